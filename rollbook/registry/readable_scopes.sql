SELECT o.object_id, o.object_type, unnest([o.object_id, o.parent_id, p.parent_id]) AS scope_id
FROM catalog_objects o
LEFT JOIN catalog_objects p ON p.object_id = o.parent_id
WHERE o.object_type IN ('table', 'view')
