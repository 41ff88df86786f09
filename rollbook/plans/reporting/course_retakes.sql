WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY course_id, student_id ORDER BY term) AS attempt
    FROM valid_enrollments
)
SELECT
    course_id,
    count(*) FILTER (attempt = 1) AS student_count,
    count(*) FILTER (attempt = 2) AS retaking_students,
    max(attempt) AS most_attempts
FROM numbered
GROUP BY course_id
