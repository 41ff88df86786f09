WITH earlier AS (
    SELECT
        write_id,
        lead(changed_at) OVER (PARTITION BY event_id ORDER BY changed_at, write_id) AS was_closed_at
    FROM effective_writes
    WHERE received_at < '2025-10-01'
)
SELECT
    write_id,
    event_id,
    closed_at,
    CASE
        WHEN earlier.write_id IS NULL THEN 'new'
        WHEN closed_at IS NOT DISTINCT FROM was_closed_at THEN 'unchanged'
        WHEN was_closed_at IS NULL THEN 'closed'
        ELSE 'shortened'
    END AS effect
FROM effective_writes
LEFT JOIN earlier USING (write_id)
WHERE change_kind <> 'delete'
