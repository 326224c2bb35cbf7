WITH conn AS (
    SELECT session_id, user_name, min(activity_at_utc) FILTER (activity_type = 'C') AS connected_at,
           max(activity_at_utc) FILTER (activity_type = 'D') AS disconnected_at
    FROM connection_activity WHERE session_id IS DISTINCT FROM '00000000.00000000' GROUP BY ALL
),
ddl AS (SELECT session_id, user_name, statement_started_at_utc AS at FROM ddl_activity WHERE session_id IS DISTINCT FROM '00000000.00000000'),
keys AS (SELECT session_id, user_name FROM conn UNION SELECT session_id, user_name FROM ddl)
SELECT k.session_id, k.user_name, any_value(c.connected_at), any_value(c.disconnected_at), count(d.at), min(d.at), max(d.at),
       count(d.at) FILTER (c.connected_at IS NULL OR d.at < c.connected_at OR d.at > c.disconnected_at)
FROM keys k
LEFT JOIN conn c ON c.session_id IS NOT DISTINCT FROM k.session_id AND c.user_name IS NOT DISTINCT FROM k.user_name
LEFT JOIN ddl d ON d.session_id IS NOT DISTINCT FROM k.session_id AND d.user_name IS NOT DISTINCT FROM k.user_name
GROUP BY k.session_id, k.user_name
