WITH final_students AS (
    SELECT
        *,
        CASE
            WHEN first_name LIKE '%,' THEN last_name || ' ' || first_name[:-2]
            ELSE first_name || ' ' || last_name
        END AS full_name
    FROM students
    WHERE active IS NOT false
),
final_enrollments AS (
    SELECT *
    FROM changed_enrollments
    WHERE student_id NOT IN (SELECT student_id FROM students WHERE NOT active)
      AND course_id NOT IN (SELECT course_id FROM courses WHERE credits NOT BETWEEN 1 AND 10)
),
per_course AS (SELECT course_id, count(*) AS total FROM final_enrollments GROUP BY ALL)
SELECT table_name, student_id, course_id, term, full_name, total
FROM (
    SELECT 'per_course' AS table_name, * FROM per_course
    UNION ALL BY NAME
    (SELECT 'top_courses' AS table_name, * FROM per_course ORDER BY total DESC, course_id LIMIT 10)
    UNION ALL BY NAME
    SELECT 'per_student_term' AS table_name, student_id, term, count(*) AS total
    FROM final_enrollments GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'per_term' AS table_name, term, count(*) AS total FROM final_enrollments GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'enrollments_by_course' AS table_name, * FROM final_enrollments
    UNION ALL BY NAME
    SELECT 'students_by_name' AS table_name, student_id, full_name FROM final_students
    UNION ALL BY NAME
    SELECT 'student_socials' AS table_name, student_id
    FROM final_students WHERE twitter IS NOT NULL OR instagram IS NOT NULL
)
