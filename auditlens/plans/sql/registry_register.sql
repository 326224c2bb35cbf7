WITH req AS (
    SELECT seq, CASE WHEN length(trim(role_name)) >= 2 AND starts_with(trim(role_name), '"') AND ends_with(trim(role_name), '"') THEN substr(trim(role_name), 2, length(trim(role_name)) - 2) ELSE lower(trim(role_name)) END AS role_name, full_name, is_team, group_name, schema_name AS schema_given,
           coalesce(CASE WHEN length(trim(schema_name)) >= 2 AND starts_with(trim(schema_name), '"') AND ends_with(trim(schema_name), '"') THEN substr(trim(schema_name), 2, length(trim(schema_name)) - 2) ELSE lower(trim(schema_name)) END, CASE WHEN length(trim(role_name)) >= 2 AND starts_with(trim(role_name), '"') AND ends_with(trim(role_name), '"') THEN substr(trim(role_name), 2, length(trim(role_name)) - 2) ELSE lower(trim(role_name)) END) AS schema_name, extra_info,
           coalesce(ok_if_role_exists, true) AS ok_role, coalesce(ok_if_schema_exists, true) AS ok_schema
    FROM role_requests
),
judged AS (
    SELECT r.*,
        CASE WHEN r.role_name IS NULL OR r.role_name = '' THEN 'blank_name'
             WHEN length(r.role_name) > 63 THEN 'name_too_long'
             WHEN r.is_team IS NULL THEN 'null_team_flag'
             WHEN NOT r.is_team AND coalesce(trim(r.full_name), '') = '' THEN 'blank_full_name'
             WHEN r.schema_given IS NOT NULL AND r.schema_name = '' THEN 'empty_schema'
             WHEN rb.role_name IS NOT NULL AND rb.is_team <> r.is_team THEN 'team_flag_change'
             WHEN rb.role_name IS NOT NULL AND rb.schema_name <> r.schema_name THEN 'schema_change'
             WHEN sr.role_name IS NOT NULL AND NOT r.ok_role THEN 'role_exists'
             WHEN cs.schema_name IS NOT NULL AND NOT r.ok_schema THEN 'schema_exists'
             WHEN cs.schema_name IS NOT NULL AND cs.owner_name <> r.role_name THEN 'schema_owned_by_other'
             WHEN r.role_name IN ('grp_student', 'grp_instructor', 'grp_dbmanager', 'grp_team') THEN 'reserved_name'
             WHEN EXISTS (SELECT 1 FROM role_base x WHERE lower(x.role_name) = lower(r.role_name) AND x.role_name <> r.role_name)
                  THEN 'name_collision'
        END AS reason
    FROM req r
    LEFT JOIN role_base rb ON rb.role_name = r.role_name
    LEFT JOIN server_roles sr ON sr.role_name = r.role_name
    LEFT JOIN catalog_schemas cs ON cs.schema_name = r.schema_name
),
winners AS (
    SELECT * FROM (
        SELECT j.*, row_number() OVER (PARTITION BY role_name ORDER BY seq DESC) AS rn FROM judged j WHERE reason IS NULL
    ) WHERE rn = 1
)
SELECT rb.role_name,
       CASE WHEN w.role_name IS NOT NULL THEN w.full_name ELSE rb.full_name END AS full_name,
       rb.is_team, rb.schema_name,
       CASE WHEN w.role_name IS NOT NULL THEN w.extra_info ELSE rb.extra_info END AS extra_info
FROM role_base rb LEFT JOIN winners w ON w.role_name = rb.role_name
UNION ALL
SELECT w.role_name, w.full_name, w.is_team, w.schema_name, w.extra_info
FROM winners w WHERE w.role_name NOT IN (SELECT role_name FROM role_base)
