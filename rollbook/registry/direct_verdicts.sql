SELECT principal_name, object_id, object_type, bool_and(verdict = 'grant') AS can_read
FROM (
    SELECT holder AS principal_name, scope_id, verdict FROM standing_entries
    UNION ALL
    SELECT principal_name, scope_id, verdict
    FROM standing_memberships JOIN standing_entries USING (holder)
)
JOIN readable_scopes USING (scope_id)
GROUP BY ALL
