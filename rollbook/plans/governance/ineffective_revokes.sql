SELECT principal_name, object_id, max(logged_at) AS revoked_at
FROM direct_verdicts
JOIN security_log USING (object_id)
WHERE can_read AND grantee_name = principal_name AND action_name IN ('grant', 'deny', 'revoke')
GROUP BY principal_name, object_id
HAVING last(action_name ORDER BY logged_at, log_id) = 'revoke'
