SELECT *, lead(changed_at) OVER (PARTITION BY event_id ORDER BY changed_at, write_id) AS closed_at
FROM parsed_writes
WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update') AND is_json
