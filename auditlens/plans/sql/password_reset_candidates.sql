WITH parsed AS (
    SELECT l.*,
           regexp_extract(log_time, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([A-Z]+)$', 1) AS t_base,
           regexp_extract(log_time, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([A-Z]+)$', 2) AS t_frac,
           regexp_extract(log_time, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([A-Z]+)$', 3) AS t_zone
    FROM server_log l
),
timed AS (
    SELECT p.*,
           CASE WHEN t_base <> '' AND t_zone IN ('EST', 'EDT', 'UTC')
                     AND TRY_CAST(t_base || '.' || rpad(substr(t_frac || '000', 2, 3), 3, '0') AS TIMESTAMP) IS NOT NULL
                THEN TRY_CAST(t_base || '.' || rpad(substr(t_frac || '000', 2, 3), 3, '0') AS TIMESTAMP)
                     + (CASE t_zone WHEN 'EST' THEN 5 WHEN 'EDT' THEN 4 ELSE 0 END) * INTERVAL 1 HOUR
           END AS at_utc
    FROM parsed p
),
success AS (SELECT user_name, max(at_utc) AS at FROM timed WHERE starts_with(message, 'connection authorized') GROUP BY user_name)
SELECT t.user_name, count(DISTINCT t.session_id), min(t.at_utc), max(t.at_utc), any_value(s.at)
FROM timed t LEFT JOIN success s ON s.user_name = t.user_name
WHERE t.sql_state_code = '28P01' AND t.at_utc IS NOT NULL AND (s.at IS NULL OR t.at_utc > s.at)
  AND t.user_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
GROUP BY t.user_name
