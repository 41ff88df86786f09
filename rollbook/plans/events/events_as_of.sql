SELECT event_id, payload, changed_at AS valid_from
FROM effective_writes
WHERE change_kind <> 'delete'
  AND changed_at <= '2025-10-01'
  AND (closed_at IS NULL OR closed_at > '2025-10-01')
