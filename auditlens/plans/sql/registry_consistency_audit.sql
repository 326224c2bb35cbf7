WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
g AS (
    SELECT member_name AS name, bool_or(role_name IN ('grp_student', 'grp_instructor', 'grp_dbmanager')) AS in_user_group,
           bool_or(role_name = 'grp_team') AS in_team
    FROM closure GROUP BY member_name
),
p AS (
    SELECT rb.role_name, 'no_server_role' AS problem FROM role_base rb
    WHERE rb.role_name NOT IN (SELECT role_name FROM server_roles)
    UNION ALL
    SELECT rb.role_name, 'no_schema' FROM role_base rb WHERE rb.schema_name NOT IN (SELECT schema_name FROM catalog_schemas)
    UNION ALL
    SELECT rb.role_name, 'schema_owner_mismatch' FROM role_base rb JOIN catalog_schemas cs ON cs.schema_name = rb.schema_name
    WHERE cs.owner_name <> rb.role_name
    UNION ALL
    SELECT rb.role_name, 'no_group' FROM role_base rb LEFT JOIN g ON g.name = rb.role_name
    WHERE NOT rb.is_team AND NOT coalesce(g.in_user_group, false)
    UNION ALL
    SELECT rb.role_name, 'team_not_in_group' FROM role_base rb LEFT JOIN g ON g.name = rb.role_name
    WHERE rb.is_team AND NOT coalesce(g.in_team, false)
)
SELECT * FROM p
