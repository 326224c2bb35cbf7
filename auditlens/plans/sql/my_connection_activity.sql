SELECT activity_at, activity_type, session_id, application_name FROM (
SELECT user_name, timezone('America/New_York', activity_at_utc AT TIME ZONE 'UTC') AS activity_at,
       CASE activity_type WHEN 'C' THEN 'Connection' WHEN 'D' THEN 'Disconnection' END AS activity_type,
       session_id, application_name FROM connection_activity
) WHERE user_name = 'ta_autograder' ORDER BY activity_at DESC
