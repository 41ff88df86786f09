SELECT write_id, event_id, is_json, tipo, origen
FROM parsed_writes
WHERE change_kind IN ('insert', 'update')
