WITH d AS (
    SELECT upper(ddl_operation) AS op, split_part(ddl_object, '.', 1) AS schema_name, statement_started_at_utc AS at_utc, user_name,
           CASE WHEN contains(ddl_object, '.') THEN substr(ddl_object, strpos(ddl_object, '.') + 1) END AS table_name
    FROM ddl_activity WHERE statement_started_at_utc < TIMESTAMP '2024-03-02 05:00:00'
),
made AS (SELECT * FROM d WHERE op IN ('CREATE TABLE', 'CREATE TABLE AS', 'SELECT INTO') AND table_name IS NOT NULL),
alive AS (
    SELECT m.* FROM made m WHERE NOT EXISTS (
        SELECT 1 FROM d e WHERE e.schema_name = m.schema_name AND e.at_utc >= m.at_utc
          AND (e.op = 'DROP SCHEMA' OR (e.op = 'DROP TABLE' AND e.table_name = m.table_name)))
),
latest AS (SELECT schema_name, table_name, max(at_utc) AS created_at FROM alive GROUP BY ALL)
SELECT l.schema_name, l.table_name,
       (SELECT min(user_name) FROM alive a WHERE a.schema_name = l.schema_name AND a.table_name = l.table_name AND a.at_utc = l.created_at),
       l.created_at,
       greatest(l.created_at, (SELECT max(at_utc) FROM d WHERE op = 'ALTER TABLE' AND d.schema_name = l.schema_name AND d.table_name = l.table_name))
FROM latest l
