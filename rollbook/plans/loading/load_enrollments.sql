WITH keys AS (
    SELECT student_id, course_id, upper(rtrim(term, ' ')) AS term, count(*) AS copies
    FROM enrollments
    GROUP BY 1, 2, 3
)
SELECT
    *,
    CASE
        WHEN student_id IS NULL OR course_id IS NULL OR term IS NULL THEN 'missing_value'
        WHEN NOT regexp_full_match(term, '[12][0-9]S[12]') THEN 'bad_term'
        WHEN student_id NOT IN (SELECT student_id FROM students) THEN 'unknown_student'
        WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_course'
        ELSE 'loaded'
    END AS status
FROM keys
