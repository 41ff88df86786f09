WITH cells (table_name, column_name, row_id, missing) AS (
    SELECT 'programs', 'program_name', program_id, program_name IS NULL FROM programs
    UNION ALL
    SELECT
        'courses', unnest(['course_name', 'credits']),
        course_id, unnest([course_name IS NULL, credits IS NULL])
    FROM courses
    UNION ALL
    SELECT
        'students', unnest(['first_name', 'last_name', 'age', 'active']),
        student_id, unnest([first_name IS NULL, last_name IS NULL, age IS NULL, active IS NULL])
    FROM students
    UNION ALL
    SELECT
        'student_languages', unnest(['student_id', 'language_name', 'language_level']),
        student_id, unnest([student_id IS NULL, language_name IS NULL, language_level IS NULL])
    FROM student_languages
    UNION ALL
    SELECT
        'enrollments', unnest(['student_id', 'course_id', 'term']),
        student_id, unnest([student_id IS NULL, course_id IS NULL, term IS NULL])
    FROM enrollments
)
SELECT table_name, column_name, row_id FROM cells WHERE missing
