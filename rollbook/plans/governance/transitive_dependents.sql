WITH RECURSIVE reached (target_id, object_id, distance) USING KEY (target_id, object_id) AS (
    SELECT target_id, target_id, 0 FROM enrollment_tables
    UNION ALL
    SELECT DISTINCT r.target_id, referencing_id, r.distance + 1
    FROM reached r
    JOIN object_dependencies ON referenced_id = r.object_id
    ANTI JOIN recurring.reached seen
        ON seen.target_id = r.target_id AND seen.object_id = referencing_id
)
SELECT * FROM reached WHERE distance > 0
