WITH cells AS (
    SELECT course_id, term, count(*) AS total FROM valid_enrollments GROUP BY ALL
),
grid AS (
    SELECT course_id, unnest((SELECT list(DISTINCT term) FROM cells)) AS term
    FROM (SELECT DISTINCT course_id FROM cells)
)
SELECT
    course_id,
    'term_' || lower(term) AS column_name,
    (dense_rank() OVER (ORDER BY term))::INTEGER AS column_position,
    total
FROM grid
LEFT JOIN cells USING (course_id, term)
