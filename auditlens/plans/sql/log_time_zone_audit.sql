-- Daylight saving in New York: from 2023-03-12 to 2023-11-05 06:00 UTC, and from 2024-03-10 07:00 UTC on.
WITH lines AS (
    SELECT log_file, session_id, session_line_num, log_time FROM server_log
    UNION ALL SELECT log_file, session_id, session_line_num, log_time FROM archived_log_lines
),
timed AS (
    SELECT *, right(log_time, 3) AS zone, TRY_CAST(left(log_time, 19) AS TIMESTAMP)
              + CASE right(log_time, 3) WHEN 'EDT' THEN INTERVAL 4 HOUR ELSE INTERVAL 5 HOUR END AS at_utc
    FROM lines WHERE regexp_full_match(log_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)? (EDT|EST)')
),
judged AS (SELECT *, CASE WHEN at_utc < TIMESTAMP '2023-11-05 06:00:00' OR at_utc >= TIMESTAMP '2024-03-10 07:00:00' THEN 'EDT' ELSE 'EST' END AS expected FROM timed
           WHERE at_utc IS NOT NULL)
SELECT log_file, session_id, session_line_num, log_time, expected FROM judged WHERE expected <> zone
