SELECT
    o.object_id,
    o.object_name,
    o.object_type,
    count(DISTINCT referenced_id) AS missing_objects,
    count(referenced_id) < count(*) AS has_unresolved
FROM catalog_objects o
JOIN object_dependencies ON referencing_id = o.object_id
LEFT JOIN catalog_objects used ON used.object_id = referenced_id
WHERE used.object_id IS NULL
GROUP BY ALL
