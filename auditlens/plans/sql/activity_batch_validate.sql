WITH users AS (SELECT role_name FROM role_base WHERE NOT is_team),
dup AS (
    SELECT session_id, activity_type FROM connection_activity WHERE session_id <> '00000000.00000000'
    GROUP BY session_id, activity_type HAVING count(*) > 1
),
ddl AS (
    SELECT 'ddl' AS log, d.user_name, d.statement_started_at_utc AS at_utc, d.ddl_operation AS detail, d.session_id,
        CASE WHEN d.user_name NOT IN (SELECT role_name FROM users) OR d.user_name IS NULL THEN 'unknown_user'
             WHEN coalesce(trim(d.ddl_operation), '') = '' OR coalesce(trim(d.ddl_object), '') = ''
                  OR coalesce(trim(d.session_id), '') = '' THEN 'blank_field'
             WHEN length(d.session_id) > 17 THEN 'too_long' END AS reason
    FROM ddl_activity d
),
conn AS (
    SELECT 'connection' AS log, c.user_name, c.activity_at_utc, c.activity_type, c.session_id,
        CASE WHEN c.user_name NOT IN (SELECT role_name FROM users) OR c.user_name IS NULL THEN 'unknown_user'
             WHEN coalesce(trim(c.activity_type), '') = '' OR coalesce(trim(c.session_id), '') = '' THEN 'blank_field'
             WHEN length(c.session_id) > 17 THEN 'too_long'
             WHEN c.activity_type NOT IN ('C', 'D') THEN 'bad_type'
             WHEN (c.session_id, c.activity_type) IN (SELECT (session_id, activity_type) FROM dup) THEN 'duplicate_key'
        END AS reason
    FROM connection_activity c
)
SELECT * FROM ddl WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM conn WHERE reason IS NOT NULL
