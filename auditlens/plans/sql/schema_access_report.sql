WITH RECURSIVE names AS (
    SELECT role_name AS n FROM role_base UNION SELECT role_name FROM server_roles
    UNION SELECT member_name FROM role_grants UNION SELECT role_name FROM role_grants
),
closure(member_name, role_name) AS (
    SELECT n, n FROM names WHERE n IS NOT NULL
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
users AS (SELECT role_name AS user_name, schema_name FROM role_base WHERE NOT is_team),
teams AS (SELECT role_name AS team_name, schema_name FROM role_base WHERE is_team),
inst AS (SELECT u.user_name FROM users u JOIN closure c ON c.member_name = u.user_name AND c.role_name = 'grp_instructor'),
grants AS (
    SELECT user_name, schema_name, 2 AS lvl FROM users
    UNION ALL
    SELECT c.member_name, t.schema_name, 2 FROM teams t JOIN closure c ON c.role_name = t.team_name
    UNION ALL
    SELECT i.user_name, s.schema_name, 1 FROM inst i,
        (SELECT rb.schema_name FROM role_base rb JOIN closure c ON c.member_name = rb.role_name AND c.role_name = 'grp_student'
         UNION ALL SELECT schema_name FROM teams) s
    UNION ALL
    SELECT user_name, 'public', 2 FROM inst
    UNION ALL
    SELECT c.member_name, 'public', 1 FROM closure c WHERE c.role_name IN ('grp_student', 'grp_dbmanager', 'grp_team')
)
SELECT g.user_name, g.schema_name, CASE WHEN max(lvl) = 2 THEN 'full' ELSE 'read' END AS access
FROM grants g JOIN users u ON u.user_name = g.user_name
WHERE g.schema_name IS NOT NULL
GROUP BY g.user_name, g.schema_name
