SELECT
    grantee_name AS holder,
    object_id AS scope_id,
    last(action_name ORDER BY logged_at, log_id) AS verdict
FROM security_log
WHERE action_name IN ('grant', 'deny', 'revoke')
  AND grantee_name IS NOT NULL
  AND object_id IS NOT NULL
GROUP BY ALL
HAVING verdict <> 'revoke'
