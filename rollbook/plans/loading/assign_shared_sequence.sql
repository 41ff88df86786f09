SELECT table_name, row_id, 999 + row_number() OVER (ORDER BY turn, row_id) AS code
FROM (
    SELECT 1 AS turn, 'courses' AS table_name, course_id AS row_id FROM courses
    UNION SELECT 2, 'programs', program_id FROM programs
    UNION SELECT 3, 'applications', application_id FROM applications
)
