WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
names AS (
    SELECT role_name AS name FROM role_base UNION SELECT user_name FROM ddl_activity
    UNION SELECT user_name FROM connection_activity
),
g AS (
    SELECT member_name AS name,
           bool_or(role_name = 'grp_student') AS s, bool_or(role_name = 'grp_instructor') AS i,
           bool_or(role_name = 'grp_dbmanager') AS d, bool_or(role_name = 'grp_team') AS t
    FROM closure GROUP BY member_name
)
SELECT n.name,
       rb.role_name IS NOT NULL AS is_known,
       coalesce(NOT rb.is_team, false) AS is_user,
       coalesce(rb.is_team, false) AS is_team,
       rb.schema_name,
       coalesce(NOT rb.is_team AND g.s, false) AS is_student,
       coalesce(NOT rb.is_team AND g.i, false) AS is_instructor,
       coalesce(NOT rb.is_team AND g.d, false) AS is_dbmanager,
       coalesce(g.s OR g.i OR g.d OR g.t, false) AS has_group_role,
       sr.role_name IS NOT NULL AS is_server_role,
       coalesce(sr.is_superuser, false) AS is_superuser,
       coalesce(sr.can_create_role, false) AS can_create_role,
       coalesce(sr.can_create_db, false) AS can_create_db,
       coalesce(sr.can_login, false) AS can_login
FROM names n
LEFT JOIN role_base rb ON rb.role_name = n.name
LEFT JOIN g ON g.name = n.name
LEFT JOIN server_roles sr ON sr.role_name = n.name
WHERE n.name IS NOT NULL
