SELECT DISTINCT
    c.student_id, s.student_id IS NOT NULL AS found, first_name || ' ' || last_name AS full_name
FROM enrollment_changes c
LEFT JOIN students s ON s.student_id = c.student_id
WHERE c.student_id IS NOT NULL
