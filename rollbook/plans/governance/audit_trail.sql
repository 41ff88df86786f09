SELECT DISTINCT
    log_id,
    logged_at::DATE AS log_day,
    logged_at,
    if(action_name = 'login_failed', 'failed_login', 'permission_change') AS audit_group,
    action_name,
    actor_name,
    grantee_name,
    object_id,
    client_host
FROM security_log
WHERE action_name IN ('grant', 'deny', 'revoke', 'login_failed')
