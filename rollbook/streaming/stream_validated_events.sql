SELECT write_id, is_json IS TRUE AS accepted, tipo, origen
FROM parsed_writes
WHERE change_kind IN ('insert', 'update')
