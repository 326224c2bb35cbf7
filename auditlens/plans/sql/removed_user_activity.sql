WITH r AS (
    SELECT user_name, statement_started_at_utc AS t_at, 1 AS d, 0 AS c FROM ddl_activity
    UNION ALL
    SELECT user_name, activity_at_utc, 0, CASE WHEN activity_type = 'C' THEN 1 ELSE 0 END FROM connection_activity
)
SELECT user_name, sum(d)::BIGINT AS ddl_count, sum(c)::BIGINT AS connection_count,
       min(t_at) AS first_activity_at, max(t_at) AS last_activity_at
FROM r WHERE user_name NOT IN (SELECT role_name FROM role_base WHERE role_name IS NOT NULL)
GROUP BY user_name
