SELECT
    student_id,
    term,
    count(*) FILTER (credits NOT BETWEEN 1 AND 10) AS removed,
    count(*) - removed AS total_courses
FROM valid_enrollments
LEFT JOIN courses USING (course_id)
GROUP BY student_id, term
