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
status AS (
    SELECT log_file, count(*) AS line_count,
           CASE WHEN bool_or(session_id IS NULL OR session_line_num IS NULL OR log_time IS NULL OR at_utc IS NULL) THEN 'bad_row'
                WHEN log_file IN (SELECT log_file FROM timed WHERE session_id IS NOT NULL AND session_line_num IS NOT NULL
                                  GROUP BY log_file, session_id, session_line_num HAVING count(*) > 1) THEN 'duplicate_key'
           END AS status
    FROM timed GROUP BY log_file
),
ev AS (
    SELECT t.log_file, t.session_id,
           CASE WHEN starts_with(t.message, 'connection authorized') THEN 'C' ELSE 'D' END AS activity_type
    FROM timed t
    WHERE t.database_name = 'coursedb'
      AND (starts_with(t.message, 'connection authorized') OR starts_with(t.message, 'disconnection'))
      AND t.at_utc IS NOT NULL
      AND t.user_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
),
per_file AS (
    SELECT log_file, count(*) FILTER (WHERE activity_type = 'C') AS c, count(*) FILTER (WHERE activity_type = 'D') AS d,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM connection_activity s
                                          WHERE s.session_id = ev.session_id AND s.activity_type = ev.activity_type)) AS k
    FROM ev GROUP BY log_file
),
days AS (
    SELECT CAST(d AS DATE) AS log_date, 'postgresql-' || strftime(d, '%m.%d') || '.csv' AS file_name
    FROM (SELECT unnest(generate_series(DATE '2024-01-08', DATE '2024-05-03', INTERVAL 1 DAY)) AS d)
)
SELECT days.log_date, days.file_name, coalesce(s.line_count, 0)::BIGINT AS line_count,
       CASE WHEN s.log_file IS NULL THEN 'file_missing' ELSE s.status END AS status,
       coalesce(p.c, 0)::BIGINT AS connections, coalesce(p.d, 0)::BIGINT AS disconnections,
       coalesce(p.k, 0)::BIGINT AS already_stored
FROM days LEFT JOIN status s ON s.log_file = days.file_name LEFT JOIN per_file p ON p.log_file = days.file_name
