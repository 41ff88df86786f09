SELECT
    student_id,
    max(term) AS last_term,
    if(last_term < '24S1', false, s.active) AS active,
    (last_term < '24S1') IS TRUE AND s.active IS NOT FALSE AS changed
FROM students s
LEFT JOIN valid_enrollments USING (student_id)
GROUP BY student_id, s.active
