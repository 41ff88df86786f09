WITH RECURSIVE uses AS (
    SELECT DISTINCT referencing_id, referenced_id
    FROM object_dependencies
    WHERE referencing_id <> referenced_id
      AND referencing_id IN (SELECT object_id FROM catalog_objects)
      AND referenced_id IN (SELECT object_id FROM catalog_objects)
),
built (object_id, wave) USING KEY (object_id) AS (
    SELECT object_id, 0 FROM catalog_objects ANTI JOIN uses ON referencing_id = object_id
    UNION ALL
    SELECT referencing_id, max(part.wave) + 1
    FROM uses
    ANTI JOIN recurring.built done ON done.object_id = referencing_id
    LEFT JOIN recurring.built part ON part.object_id = referenced_id
    GROUP BY referencing_id
    HAVING count(part.wave) = count(*)
)
SELECT object_id, wave
FROM catalog_objects
LEFT JOIN built USING (object_id)
WHERE object_type NOT IN ('database', 'schema')
