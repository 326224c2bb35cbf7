WITH r AS (
    SELECT user_name, CAST(timezone('America/New_York', statement_started_at_utc AT TIME ZONE 'UTC') AS DATE) AS activity_date,
           1 AS d, 0 AS c, 0 AS x FROM ddl_activity
    UNION ALL
    SELECT user_name, CAST(timezone('America/New_York', activity_at_utc AT TIME ZONE 'UTC') AS DATE),
           0, CASE WHEN activity_type = 'C' THEN 1 ELSE 0 END, CASE WHEN activity_type = 'D' THEN 1 ELSE 0 END
    FROM connection_activity
)
SELECT user_name, activity_date, sum(d)::BIGINT AS ddl_count, sum(c)::BIGINT AS connection_count,
       sum(x)::BIGINT AS disconnection_count
FROM r GROUP BY user_name, activity_date
