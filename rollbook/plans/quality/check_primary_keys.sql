WITH keys (table_name, student_id, course_id, key_text, incomplete) AS (
    SELECT
        'enrollments', student_id, course_id, lower(rtrim(term, ' ')),
        student_id IS NULL OR course_id IS NULL OR term IS NULL
    FROM enrollments
    UNION ALL
    SELECT
        'student_languages', student_id, NULL, lower(rtrim(language_name, ' ')),
        student_id IS NULL OR language_name IS NULL
    FROM student_languages
)
SELECT
    table_name, student_id, course_id, key_text,
    count(*) AS row_count,
    CASE WHEN incomplete THEN 'null_key' ELSE 'repeated' END AS problem
FROM keys
GROUP BY table_name, student_id, course_id, key_text, incomplete
HAVING incomplete OR row_count > 1
