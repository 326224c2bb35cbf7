WITH RECURSIVE closure(member_name, role_name) AS (
    SELECT g, g FROM (VALUES ('grp_student'), ('grp_instructor'), ('grp_dbmanager'), ('grp_team')) v(g)
    UNION
    SELECT g.member_name, c.role_name FROM role_grants g JOIN closure c ON g.role_name = c.member_name
),
students AS (SELECT role_name AS user_name FROM role_base rb WHERE NOT is_team
      AND EXISTS (SELECT 1 FROM closure c WHERE c.member_name = rb.role_name AND c.role_name = 'grp_student')),
open_now AS (
    SELECT session_id,
           struct_extract(min({'t': activity_at_utc, 'u': user_name}) FILTER (WHERE activity_type = 'C'), 'u') AS user_name,
           min(activity_at_utc) FILTER (WHERE activity_type = 'C') AS session_started_at
    FROM connection_activity
    WHERE session_id <> '00000000.00000000' AND activity_at_utc <= TIMESTAMP '2024-03-20 12:00:00'
    GROUP BY session_id
    HAVING count(*) FILTER (WHERE activity_type = 'C') > 0 AND count(*) FILTER (WHERE activity_type = 'D') = 0
)
SELECT o.user_name, count(*)::BIGINT AS open_sessions, min(o.session_started_at) AS oldest_start,
       count(*) >= 5 AS at_limit
FROM open_now o JOIN students s ON s.user_name = o.user_name
GROUP BY o.user_name
