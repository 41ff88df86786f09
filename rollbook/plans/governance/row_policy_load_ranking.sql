SELECT
    student_id,
    term,
    first_name || ' ' || last_name AS full_name,
    count(*) AS courses_enrolled,
    dense_rank() OVER (PARTITION BY term ORDER BY count(*) DESC) AS load_rank,
    lag(count(*), 1, 0) OVER (PARTITION BY student_id ORDER BY term) AS previous_load
FROM valid_enrollments
JOIN students USING (student_id)
WHERE active
GROUP BY student_id, first_name, last_name, term
