SELECT
    event_id,
    first(payload ORDER BY changed_at, write_id) AS payload,
    '2026-01-01 00:00:00.000000' AS valid_from,
    '9999-12-31 00:00:00.000000' AS valid_to
FROM effective_writes
WHERE change_kind = 'insert'
GROUP BY event_id
