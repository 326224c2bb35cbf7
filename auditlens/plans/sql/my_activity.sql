WITH all_rows AS (
    SELECT user_name, timezone('America/New_York', statement_started_at_utc AT TIME ZONE 'UTC') AS activity_at,
           'DDL Query' AS activity_type, session_id, NULL::VARCHAR AS application_name, ddl_operation, ddl_object
    FROM ddl_activity
    UNION ALL
    SELECT user_name, timezone('America/New_York', activity_at_utc AT TIME ZONE 'UTC'),
           CASE activity_type WHEN 'C' THEN 'Connection' WHEN 'D' THEN 'Disconnection' END,
           session_id, application_name, NULL::VARCHAR, NULL::VARCHAR
    FROM connection_activity
)
SELECT activity_at, activity_type, session_id, application_name, ddl_operation, ddl_object
FROM all_rows WHERE user_name = 'ta_autograder' ORDER BY activity_at DESC
