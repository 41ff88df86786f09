WITH versions AS (FROM effective_writes WHERE change_kind <> 'delete'),
present AS (FROM versions WHERE closed_at IS NULL),
target AS (
    FROM versions WHERE changed_at <= '2025-10-01' AND (closed_at > '2025-10-01') IS NOT FALSE
)
SELECT
    event_id,
    CASE
        WHEN present.payload IS NULL THEN 'insert'
        WHEN target.payload IS NULL THEN 'delete'
        ELSE 'update'
    END AS repair,
    target.payload
FROM present
FULL JOIN target USING (event_id)
WHERE present.payload IS DISTINCT FROM target.payload
