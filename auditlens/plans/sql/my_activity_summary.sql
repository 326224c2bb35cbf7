WITH last_ddl AS (
    SELECT user_name, statement_started_at_utc, ddl_operation, ddl_object,
           row_number() OVER (PARTITION BY user_name ORDER BY statement_started_at_utc DESC, ddl_operation DESC, ddl_object DESC) AS rn,
           count(*) OVER (PARTITION BY user_name) AS n
    FROM ddl_activity
),
ddl AS (SELECT user_name, n AS ddl_count, ddl_operation AS last_ddl_operation, ddl_object AS last_ddl_object,
               statement_started_at_utc AS last_ddl_activity_at FROM last_ddl WHERE rn = 1),
conn AS (SELECT user_name, count(*) AS connection_count, max(activity_at_utc) AS last_connection_at
         FROM connection_activity WHERE activity_type = 'C' GROUP BY user_name),
u AS (SELECT role_name AS user_name FROM role_base WHERE NOT is_team AND role_name = 'ta_autograder'),
s AS (
SELECT u.user_name, coalesce(ddl.ddl_count, 0)::BIGINT AS ddl_count, ddl.last_ddl_operation, ddl.last_ddl_object,
       timezone('America/New_York', ddl.last_ddl_activity_at AT TIME ZONE 'UTC') AS last_ddl_activity_at,
       coalesce(conn.connection_count, 0)::BIGINT AS connection_count,
       timezone('America/New_York', conn.last_connection_at AT TIME ZONE 'UTC') AS last_connection_at
FROM u LEFT JOIN ddl USING (user_name) LEFT JOIN conn USING (user_name)
)
SELECT ddl_count, last_ddl_operation, last_ddl_object, last_ddl_activity_at, connection_count, last_connection_at FROM s
