WITH log AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, log_id) AS turn
    FROM (SELECT DISTINCT * FROM security_log)
),
reads AS (
    SELECT log_id, turn, actor_name, [log.object_id, o.parent_id, p.parent_id] AS scopes
    FROM log
    LEFT JOIN catalog_objects o USING (object_id)
    LEFT JOIN catalog_objects p ON p.object_id = o.parent_id
    WHERE action_name = 'read'
),
holders AS (
    SELECT turn, actor_name AS holder FROM reads
    UNION
    SELECT r.turn, m.role_name
    FROM reads r
    JOIN log m ON m.grantee_name = r.actor_name AND m.turn < r.turn
    WHERE m.action_name IN ('add_member', 'drop_member')
    GROUP BY r.turn, m.role_name
    HAVING arg_max(m.action_name, m.turn) = 'add_member'
)
SELECT r.log_id, holder, scope_id, arg_max(e.action_name, e.turn) AS verdict
FROM (SELECT log_id, turn, unnest(scopes) AS scope_id FROM reads) r
JOIN holders USING (turn)
JOIN log e ON e.grantee_name = holder AND e.object_id = scope_id AND e.turn < r.turn
WHERE e.action_name IN ('grant', 'deny', 'revoke')
GROUP BY r.log_id, holder, scope_id
