WITH RECURSIVE names AS (
    SELECT role_name AS n FROM role_base UNION SELECT role_name FROM server_roles
    UNION SELECT member_name FROM role_grants UNION SELECT role_name FROM role_grants
),
closure(member_name, role_name) AS (
    SELECT n, n FROM names WHERE n IS NOT NULL
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
)
SELECT c.role_name AS team_name, c.member_name
FROM closure c
JOIN role_base t ON t.role_name = c.role_name AND t.is_team
JOIN role_base u ON u.role_name = c.member_name AND NOT u.is_team
WHERE c.member_name <> c.role_name
ORDER BY team_name
