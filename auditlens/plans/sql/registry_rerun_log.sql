WITH req AS (
    SELECT *, CASE WHEN length(trim(role_name)) >= 2 AND starts_with(trim(role_name), '"') AND ends_with(trim(role_name), '"')
                   THEN substr(trim(role_name), 2, length(trim(role_name)) - 2) ELSE lower(trim(role_name)) END AS name
    FROM role_request_log
),
said AS (
    SELECT request_id, batch_id, outcome, decided_at_utc,
           [name, full_name, is_team::VARCHAR, group_name, schema_name, extra_info, ok_if_role_exists::VARCHAR, ok_if_schema_exists::VARCHAR]::VARCHAR[] AS text
    FROM req
),
waiting AS (SELECT * FROM said WHERE outcome IS NULL),
batches AS (SELECT DISTINCT batch_id FROM waiting),
resent AS (
    SELECT b.batch_id, min(e.batch_id) AS resent_batch_id
    FROM batches b JOIN (SELECT DISTINCT batch_id FROM said) e ON e.batch_id < b.batch_id
    WHERE NOT EXISTS (SELECT 1 FROM waiting w WHERE w.batch_id = b.batch_id
                      AND w.text NOT IN (SELECT s.text FROM said s WHERE s.batch_id = e.batch_id))
    GROUP BY b.batch_id
)
SELECT w.request_id, w.batch_id, a.request_id AS applied_request_id, a.decided_at_utc AS applied_at, r.resent_batch_id
FROM waiting w
LEFT JOIN (SELECT text, min(request_id) AS request_id, arg_min(decided_at_utc, request_id) AS decided_at_utc
           FROM said WHERE outcome = 'applied' GROUP BY text) a ON a.text = w.text
LEFT JOIN resent r ON r.batch_id = w.batch_id
