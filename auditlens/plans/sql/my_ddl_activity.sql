SELECT statement_started_at, session_id, ddl_operation, ddl_object FROM (
SELECT user_name, timezone('America/New_York', statement_started_at_utc AT TIME ZONE 'UTC') AS statement_started_at,
       session_id, ddl_operation, ddl_object FROM ddl_activity
) WHERE user_name = 'ta_autograder' ORDER BY statement_started_at DESC
