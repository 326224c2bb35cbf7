WITH RECURSIVE names AS (
    SELECT role_name AS n FROM role_base UNION SELECT role_name FROM server_roles
    UNION SELECT member_name FROM role_grants UNION SELECT role_name FROM role_grants
),
closure(member_name, role_name) AS (
    SELECT n, n FROM names WHERE n IS NOT NULL
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
tm AS (
    SELECT c.role_name AS team_name, c.member_name FROM closure c
    JOIN role_base u ON u.role_name = c.member_name AND NOT u.is_team
    WHERE c.member_name <> c.role_name
),
rows AS (
    SELECT t.role_name AS team_name, d.user_name, d.statement_started_at_utc
    FROM role_base t JOIN ddl_activity d ON split_part(d.ddl_object, '.', 1) = t.schema_name
    WHERE t.is_team
)
SELECT t.role_name AS team_name,
       (SELECT count(*) FROM tm WHERE tm.team_name = t.role_name)::BIGINT AS member_count,
       (SELECT count(*) FROM rows r WHERE r.team_name = t.role_name)::BIGINT AS ddl_count,
       (SELECT count(DISTINCT r.user_name) FROM rows r JOIN tm ON tm.team_name = r.team_name AND tm.member_name = r.user_name
        WHERE r.team_name = t.role_name)::BIGINT AS active_members,
       (SELECT max(r.statement_started_at_utc) FROM rows r WHERE r.team_name = t.role_name) AS last_ddl_at
FROM role_base t WHERE t.is_team
