SELECT program_id, tipo, count(*) AS event_count, count(DISTINCT student_id) AS student_count
FROM effective_writes
JOIN students ON entity_id = student_id::VARCHAR
WHERE change_kind <> 'delete' AND closed_at IS NULL AND entidad = 'estudiante'
GROUP BY program_id, tipo
