SELECT write_id, event_id, changed_at AS valid_from, closed_at
FROM effective_writes
WHERE change_kind <> 'delete'
