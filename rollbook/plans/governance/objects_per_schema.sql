SELECT lower(rtrim(parent.object_name, ' ')) AS schema_name, child.object_type, count(*) AS total
FROM catalog_objects child
JOIN catalog_objects parent ON parent.object_id = child.parent_id
WHERE parent.object_type = 'schema'
GROUP BY ALL
