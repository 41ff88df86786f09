WITH careers AS (
    SELECT
        student_id,
        min(term) AS first_term,
        max(term) AS last_term,
        count(*) OVER (PARTITION BY min(term)) AS cohort_size
    FROM valid_enrollments
    GROUP BY student_id
)
SELECT
    first_term,
    term,
    cohort_size,
    count(DISTINCT student_id) AS student_count,
    count(DISTINCT student_id) FILTER (term = last_term) AS last_seen_count
FROM valid_enrollments
JOIN careers USING (student_id)
GROUP BY first_term, term, cohort_size
