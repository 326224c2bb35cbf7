WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
students AS (SELECT role_name AS user_name FROM role_base rb WHERE NOT is_team
      AND EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_student')),
t AS (
    SELECT DISTINCT o.owner_name AS user_name, o.schema_name, o.object_name AS table_name,
           CASE WHEN o.kind_code IN ('r', 'p') THEN 'TABLE' ELSE 'VIEW' END AS table_type
    FROM catalog_objects o JOIN students s ON s.user_name = o.owner_name
    WHERE o.kind_code IN ('r', 'p', 'v')
)
SELECT user_name, count(*)::BIGINT AS table_count FROM t GROUP BY user_name
