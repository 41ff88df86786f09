WITH RECURSIVE synonyms AS (
    SELECT object_id, count(DISTINCT referenced_id) AS named, min(referenced_id) AS next_id
    FROM catalog_objects
    LEFT JOIN object_dependencies ON referencing_id = object_id
    WHERE object_type = 'synonym'
    GROUP BY ALL
),
walks(synonym_id, at_id, passed) AS (
    SELECT object_id, object_id, []::BIGINT[] FROM synonyms
    UNION ALL
    SELECT synonym_id, next_id, list_append(passed, at_id)
    FROM walks
    JOIN synonyms ON object_id = at_id
    WHERE named = 1 AND NOT list_contains(passed, at_id)
)
SELECT
    synonym_id,
    own.object_name AS synonym_name,
    CASE
        WHEN target.object_type IN ('table', 'view') THEN 'resolved'
        WHEN target.object_id IS NOT NULL THEN 'other_type'
        WHEN list_contains(passed, at_id) THEN 'cycle'
        WHEN named > 1 THEN 'ambiguous'
        ELSE 'dangling'
    END AS status,
    target.object_id AS target_id,
    parent.object_name AS target_schema,
    target.object_name AS target_name,
    target.object_type AS target_type,
    CASE WHEN target.object_id IS NOT NULL THEN len(passed)::INTEGER END AS hops
FROM walks
JOIN catalog_objects own ON own.object_id = synonym_id
LEFT JOIN synonyms ON synonyms.object_id = at_id
LEFT JOIN catalog_objects target ON target.object_id = at_id AND target.object_type <> 'synonym'
LEFT JOIN catalog_objects parent ON parent.object_id = target.parent_id
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY synonym_id)
