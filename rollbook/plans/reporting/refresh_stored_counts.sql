SELECT
    CASE
        WHEN course_id IS NOT NULL THEN 'per_course'
        WHEN student_id IS NOT NULL THEN 'per_student_term'
        ELSE 'per_term'
    END AS count_name,
    student_id,
    course_id,
    term,
    count(*) AS total
FROM changed_enrollments
GROUP BY GROUPING SETS ((course_id), (student_id, term), (term))
