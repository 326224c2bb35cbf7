WITH RECURSIVE parsed AS (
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
closure(member_name) AS (
    SELECT 'grp_student'
    UNION
    SELECT g.member_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
errors AS (
    SELECT * FROM timed WHERE database_name = 'coursedb' AND error_severity = 'ERROR'
      AND user_name IN (SELECT role_name FROM role_base WHERE NOT is_team) AND user_name IN (SELECT member_name FROM closure)
),
once AS (SELECT DISTINCT user_name, sql_state_code, session_id, session_line_num FROM errors WHERE session_line_num IS NOT NULL
         UNION ALL SELECT user_name, sql_state_code, session_id, NULL FROM errors WHERE session_line_num IS NULL)
SELECT o.user_name, o.sql_state_code, count(*), count(DISTINCT o.session_id),
       (SELECT max(at_utc) FROM errors e WHERE e.user_name = o.user_name AND e.sql_state_code IS NOT DISTINCT FROM o.sql_state_code)
FROM once o GROUP BY o.user_name, o.sql_state_code
