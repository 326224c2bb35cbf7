WITH firings AS (
    SELECT user_name, session_started_at_utc, pid, statement_id, trigger_event, command_tag, statement_started_at_utc,
           object_identity,
           row_number() OVER (PARTITION BY user_name, session_started_at_utc, pid, statement_id, trigger_event
                              ORDER BY object_identity, command_tag, statement_started_at_utc) AS rn
    FROM ddl_command_events
    WHERE object_identity IS NOT NULL AND user_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
),
rows AS (
    SELECT user_name, statement_started_at_utc, command_tag AS ddl_operation, object_identity AS ddl_object,
           lower(hex(floor(epoch_ms(session_started_at_utc) / 1000)::BIGINT)) || '.' || lower(hex(pid::BIGINT)) AS session_id
    FROM firings WHERE rn = 1
)
SELECT * FROM rows
