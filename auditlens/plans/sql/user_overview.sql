WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
flags AS (
    SELECT rb.role_name AS user_name, rb.full_name, rb.schema_name, rb.extra_info,
           EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_student') AS is_student,
           EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_instructor') AS is_instructor,
           EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_dbmanager') AS is_dbmanager
    FROM role_base rb WHERE NOT rb.is_team
),
last_ddl AS (
    SELECT user_name, statement_started_at_utc, ddl_operation, ddl_object,
           row_number() OVER (PARTITION BY user_name ORDER BY statement_started_at_utc DESC, ddl_operation DESC, ddl_object DESC) AS rn,
           count(*) OVER (PARTITION BY user_name) AS n
    FROM ddl_activity
),
ddl AS (SELECT user_name, n AS ddl_count, ddl_operation AS last_ddl_operation, ddl_object AS last_ddl_object,
               statement_started_at_utc AS last_ddl_activity_at FROM last_ddl WHERE rn = 1),
conn AS (SELECT user_name, count(*) AS connection_count, max(activity_at_utc) AS last_connection_at
         FROM connection_activity WHERE activity_type = 'C' GROUP BY user_name)
SELECT f.user_name, f.full_name, f.schema_name, f.extra_info, f.is_student, f.is_instructor, f.is_dbmanager,
       (f.is_student OR f.is_instructor OR f.is_dbmanager) AS has_group_role,
       coalesce(ddl.ddl_count, 0)::BIGINT AS ddl_count, ddl.last_ddl_operation, ddl.last_ddl_object,
       ddl.last_ddl_activity_at, coalesce(conn.connection_count, 0)::BIGINT AS connection_count,
       conn.last_connection_at
FROM flags f LEFT JOIN ddl USING (user_name) LEFT JOIN conn USING (user_name)
