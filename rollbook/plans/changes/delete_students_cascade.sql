SELECT table_name, student_id, count(*) AS rows_left
FROM (
    SELECT 'students' AS table_name, student_id FROM students
    UNION ALL SELECT 'enrollments', student_id FROM enrollments
    UNION ALL SELECT 'student_languages', student_id FROM student_languages
)
ANTI JOIN (SELECT student_id FROM students WHERE NOT active) USING (student_id)
GROUP BY ALL
