WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
all_rows AS (
    SELECT user_name, timezone('America/New_York', statement_started_at_utc AT TIME ZONE 'UTC') AS activity_at,
           'DDL Query' AS activity_type, session_id, NULL::VARCHAR AS application_name, ddl_operation, ddl_object
    FROM ddl_activity
    UNION ALL
    SELECT user_name, timezone('America/New_York', activity_at_utc AT TIME ZONE 'UTC'),
           CASE activity_type WHEN 'C' THEN 'Connection' WHEN 'D' THEN 'Disconnection' END,
           session_id, application_name, NULL::VARCHAR, NULL::VARCHAR
    FROM connection_activity
)
SELECT a.* FROM all_rows a
WHERE a.user_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
  AND a.user_name IN (SELECT member_name FROM closure WHERE role_name = 'grp_student')
ORDER BY a.user_name, a.activity_at DESC
