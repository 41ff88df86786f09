SELECT DISTINCT
    log_id,
    actor_name,
    object_id,
    CASE
        WHEN log_id IN (SELECT log_id FROM entries_behind_reads WHERE verdict = 'deny')
        THEN 'denied'
        WHEN log_id NOT IN (SELECT log_id FROM entries_behind_reads WHERE verdict = 'grant')
        THEN 'no_grant'
    END AS reason
FROM security_log
WHERE action_name = 'read' AND actor_name IS NOT NULL AND object_id IS NOT NULL
  AND reason IS NOT NULL
