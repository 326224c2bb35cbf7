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
events AS (
    SELECT t.user_name, t.at_utc AS activity_at_utc,
           CASE WHEN starts_with(t.message, 'connection authorized') THEN 'C' ELSE 'D' END AS activity_type,
           t.session_id, CASE WHEN t.application_name = '' THEN NULL ELSE t.application_name END AS application_name
    FROM timed t
    WHERE t.database_name = 'coursedb'
      AND (starts_with(t.message, 'connection authorized') OR starts_with(t.message, 'disconnection'))
      AND t.at_utc IS NOT NULL
      AND t.user_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
)
SELECT * FROM events
