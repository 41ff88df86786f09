WITH repaired (student_id, first_name, last_name, changed) AS (
    SELECT student_id, last_name, left(first_name, -1), true
    FROM students
    WHERE first_name LIKE '%,'
    UNION ALL
    SELECT student_id, first_name, last_name, false
    FROM students
    WHERE (first_name LIKE '%,') IS NOT TRUE
)
SELECT student_id, first_name, last_name, first_name || ' ' || last_name AS full_name, changed
FROM repaired
