SELECT o.object_id AS target_id
FROM catalog_objects o
JOIN catalog_objects s ON s.object_id = o.parent_id
WHERE lower(rtrim(o.object_name, ' ')) = 'enrollments'
  AND lower(rtrim(s.object_name, ' ')) = 'registry'
  AND s.object_type = 'schema'
