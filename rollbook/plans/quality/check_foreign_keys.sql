WITH unmatched (table_name, column_name, student_id, missing_id) AS (
    SELECT 'students', 'program_id', student_id, program_id
    FROM students ANTI JOIN programs USING (program_id)
    UNION ALL
    SELECT 'students', 'contact_id', student_id, contact_id
    FROM students ANTI JOIN contacts USING (contact_id)
    UNION ALL
    SELECT 'student_languages', 'student_id', student_id, student_id
    FROM student_languages ANTI JOIN students USING (student_id)
    UNION ALL
    SELECT 'enrollments', 'student_id', student_id, student_id
    FROM enrollments ANTI JOIN students USING (student_id)
    UNION ALL
    SELECT 'enrollments', 'course_id', student_id, course_id
    FROM enrollments ANTI JOIN courses USING (course_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
