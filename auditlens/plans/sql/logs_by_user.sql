SELECT 'connection_activity' AS log_name, user_name, count(*) AS row_count, min(activity_at_utc) AS first_at, max(activity_at_utc) AS last_at
FROM connection_activity GROUP BY user_name
UNION ALL
SELECT 'ddl_activity', user_name, count(*), min(statement_started_at_utc), max(statement_started_at_utc)
FROM ddl_activity GROUP BY user_name
