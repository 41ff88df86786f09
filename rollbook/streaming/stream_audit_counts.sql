SELECT
    date_trunc('hour', logged_at) AS hour_start,
    if(action_name = 'login_failed', 'failed_login', 'permission_change') AS audit_group,
    lower(rtrim(actor_name, ' ')) AS actor_name,
    count(DISTINCT log_id) AS records
FROM security_log
WHERE action_name IN ('grant', 'deny', 'revoke', 'login_failed')
GROUP BY 1, 2, 3
