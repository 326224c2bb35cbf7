WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
req AS (
    SELECT role_name, group_name,
           coalesce(drop_from_server, false) AS drop_server, coalesce(ok_if_remains_member, true) AS ok_member,
           coalesce(replace(lower(trim(disposition)), '-', '_'), 'assign') AS disp,
           coalesce(CASE WHEN length(trim(new_owner)) >= 2 AND starts_with(trim(new_owner), '"') AND ends_with(trim(new_owner), '"')
                         THEN substr(trim(new_owner), 2, length(trim(new_owner)) - 2) ELSE lower(trim(new_owner)) END, 'ins_velmora') AS owner_raw,
           CASE lower(trim(group_name)) WHEN 'student' THEN 'grp_student' WHEN 'instructor' THEN 'grp_instructor'
                WHEN 'dbmanager' THEN 'grp_dbmanager' WHEN 'team' THEN 'grp_team' END AS grp
    FROM (SELECT rb.role_name, 'student' AS group_name, false AS drop_from_server, true AS ok_if_remains_member,
                 'assign' AS disposition, NULL::VARCHAR AS new_owner
          FROM role_base rb WHERE NOT rb.is_team
            AND rb.role_name IN (SELECT member_name FROM closure WHERE role_name = 'grp_student'))
),
judged AS (
    SELECT r.*,
        CASE WHEN r.role_name NOT IN (SELECT role_name FROM role_base) THEN 'unknown_role'
             WHEN r.role_name NOT IN (SELECT role_name FROM server_roles) THEN 'registry_only'
             WHEN NOT r.ok_member AND EXISTS (
                 SELECT 1 FROM role_grants e WHERE e.member_name = r.role_name
                   AND (r.grp IS NULL OR e.role_name <> r.grp)
                   AND e.role_name IN (SELECT member_name FROM closure)) THEN 'remains_member'
             WHEN r.disp NOT IN ('as_is', 'drop', 'drop_c', 'assign', 'xfer') THEN 'bad_disposition'
             WHEN r.disp IN ('as_is', 'drop') AND r.drop_server THEN 'conflicting_options'
             WHEN r.disp IN ('assign', 'xfer') AND (trim(r.owner_raw) = '' OR r.owner_raw NOT IN (SELECT role_name FROM server_roles)
                  OR r.owner_raw IN ('grp_student', 'grp_instructor', 'grp_dbmanager', 'grp_team', 'grp_admin')) THEN 'bad_new_owner'
             ELSE 'done'
        END AS status,
        CASE WHEN r.disp IN ('assign', 'xfer') THEN r.owner_raw END AS new_owner
    FROM req r
)
SELECT o.schema_name, o.object_name, o.kind_code, o.signature, o.owner_name AS old_owner, j.new_owner
FROM catalog_objects o JOIN (SELECT role_name, max(new_owner) AS new_owner FROM judged WHERE status IN ('done', 'registry_only') GROUP BY role_name) j
  ON j.role_name = o.owner_name
