WITH RECURSIVE before_change(member_name, role_name) AS (
    SELECT DISTINCT name, name FROM (SELECT role_name AS name FROM role_base UNION SELECT role_name FROM server_roles
                                     UNION SELECT member_name FROM role_grants UNION SELECT role_name FROM role_grants)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN before_change c ON g.role_name = c.member_name
),
folded AS (
    SELECT seq, action,
           CASE WHEN length(student_name) >= 2 AND starts_with(student_name, '"') AND ends_with(student_name, '"')
                THEN substr(student_name, 2, length(student_name) - 2) ELSE lower(student_name) END AS member_name,
           CASE WHEN length(team_name) >= 2 AND starts_with(team_name, '"') AND ends_with(team_name, '"')
                THEN substr(team_name, 2, length(team_name) - 2) ELSE lower(team_name) END AS role_name
    FROM team_requests WHERE action IN ('add', 'remove')
),
decided AS (
    SELECT member_name, role_name, arg_max(action, seq) AS action FROM folded
    WHERE role_name IN (SELECT role_name FROM role_base WHERE is_team)
      AND member_name IN (SELECT b.role_name FROM role_base b JOIN before_change c ON c.member_name = b.role_name
                          WHERE NOT b.is_team AND c.role_name = 'grp_student')
    GROUP BY ALL
),
new_grants AS (
    SELECT member_name, role_name FROM role_grants g
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.member_name = g.member_name AND d.role_name = g.role_name)
    UNION
    SELECT member_name, role_name FROM decided WHERE action = 'add'
),
after_change(member_name, role_name) AS (
    SELECT DISTINCT member_name, member_name FROM before_change
    UNION
    SELECT g.member_name, c.role_name FROM new_grants g JOIN after_change c ON g.role_name = c.member_name
)
SELECT member_name, role_name, 'gained' AS change FROM (SELECT * FROM after_change EXCEPT SELECT * FROM before_change)
UNION ALL
SELECT member_name, role_name, 'lost' FROM (SELECT * FROM before_change EXCEPT SELECT * FROM after_change)
