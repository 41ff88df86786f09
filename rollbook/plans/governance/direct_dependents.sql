SELECT target_id, parent.object_name AS referencing_schema, child.object_name AS referencing_object
FROM enrollment_tables
JOIN object_dependencies ON referenced_id = target_id
JOIN catalog_objects child ON child.object_id = referencing_id
LEFT JOIN catalog_objects parent ON parent.object_id = child.parent_id
