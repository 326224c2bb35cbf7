WITH m AS (SELECT coalesce(max(activity_at_utc), TIMESTAMP '1970-01-01 00:00:00') AS mark FROM connection_activity),
f AS (SELECT CAST(timezone('America/New_York', mark AT TIME ZONE 'UTC') AS DATE) AS first_day FROM m),
days AS (SELECT unnest(generate_series(first_day, DATE '2024-05-03', INTERVAL 1 DAY)) AS d FROM f WHERE first_day <= DATE '2024-05-03')
SELECT CAST(d AS DATE) AS log_date, 'postgresql-' || strftime(d, '%m.%d') || '.csv' AS file_name FROM days
