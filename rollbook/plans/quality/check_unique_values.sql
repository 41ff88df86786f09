WITH declared (table_name, row_id, typed) AS (
    SELECT 'students', student_id, email FROM students
    UNION ALL SELECT 'contacts', contact_id, email FROM contacts
    UNION ALL SELECT 'programs', program_id, program_name FROM programs
    UNION ALL SELECT 'courses', course_id, course_name FROM courses
)
SELECT
    table_name,
    row_id,
    lower(rtrim(typed, ' ')) AS compared_value,
    count(*) OVER (PARTITION BY table_name, compared_value) AS sharing_rows
FROM declared
QUALIFY sharing_rows > 1
