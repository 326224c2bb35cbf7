WITH s AS (
    SELECT session_id,
           struct_extract(min({'t': activity_at_utc, 'u': user_name}) FILTER (WHERE activity_type = 'C'), 'u') AS user_name,
           min(activity_at_utc) FILTER (WHERE activity_type = 'C') AS connected_at,
           max(activity_at_utc) FILTER (WHERE activity_type = 'D') AS disconnected_at
    FROM connection_activity WHERE session_id <> '00000000.00000000'
    GROUP BY session_id
)
SELECT user_name, session_id, connected_at, disconnected_at,
       (epoch_us(disconnected_at) - epoch_us(connected_at)) / 1000000.0 AS duration_seconds
FROM s WHERE connected_at IS NOT NULL AND disconnected_at IS NOT NULL
