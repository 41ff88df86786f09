SELECT event_id, payload FROM effective_writes WHERE change_kind <> 'delete' AND closed_at IS NULL
