WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
s AS (SELECT role_name AS user_name FROM role_base rb WHERE NOT is_team
      AND EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_student')),
t AS (
    SELECT user_name, statement_started_at_utc AS t_at FROM ddl_activity
    UNION ALL
    SELECT user_name, activity_at_utc FROM connection_activity WHERE activity_type = 'C'
)
SELECT s.user_name, (SELECT max(t_at) FROM t WHERE t.user_name = s.user_name AND t.t_at < TIMESTAMP '2024-03-01 00:00:00') AS last_activity_at
FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_name = s.user_name AND t.t_at >= TIMESTAMP '2024-03-01 00:00:00')
