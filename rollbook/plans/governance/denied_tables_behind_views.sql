SELECT DISTINCT t.principal_name, t.object_id AS table_id, v.object_id AS view_id
FROM object_dependencies
JOIN direct_verdicts t ON t.object_id = referenced_id
JOIN direct_verdicts v ON v.object_id = referencing_id AND v.principal_name = t.principal_name
WHERE t.object_type = 'table' AND NOT t.can_read AND v.object_type = 'view' AND v.can_read
