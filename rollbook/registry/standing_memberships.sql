SELECT grantee_name AS principal_name, role_name AS holder
FROM security_log
WHERE action_name IN ('add_member', 'drop_member')
  AND grantee_name IS NOT NULL
  AND role_name IS NOT NULL
GROUP BY ALL
HAVING last(action_name ORDER BY logged_at, log_id) = 'add_member'
