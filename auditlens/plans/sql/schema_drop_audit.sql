WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
students AS (SELECT role_name AS user_name FROM role_base rb WHERE NOT is_team
      AND EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_student'))
SELECT d.* FROM ddl_activity d JOIN students s ON s.user_name = d.user_name
WHERE upper(trim(d.ddl_operation)) IN ('DROP SCHEMA', 'DROP OWNED')
