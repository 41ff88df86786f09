WITH uses AS (
    SELECT holder, scope_id
    FROM entries_behind_reads
    JOIN security_log reading USING (log_id)
    WHERE verdict = 'grant'
      AND log_id NOT IN (SELECT log_id FROM entries_behind_reads WHERE verdict = 'deny')
      AND NOT EXISTS (
          FROM security_log ending
          WHERE ending.grantee_name = holder
            AND ending.object_id = scope_id
            AND ending.action_name IN ('revoke', 'deny')
            AND (ending.logged_at, ending.log_id) > (reading.logged_at, reading.log_id)
      )
)
SELECT grantee_name, object_id, max(logged_at) AS granted_at
FROM standing_entries
ANTI JOIN uses USING (holder, scope_id)
JOIN security_log ON grantee_name = holder AND object_id = scope_id AND action_name = verdict
WHERE verdict = 'grant'
GROUP BY grantee_name, object_id
