WITH latest AS (
    FROM valid_enrollments QUALIFY rank() OVER (PARTITION BY student_id ORDER BY term DESC) = 1
)
SELECT first_name || ' ' || last_name AS full_name, course_name, term
FROM latest
JOIN students USING (student_id)
JOIN courses USING (course_id)
