SELECT
    program_id,
    term,
    program_name,
    count(*) AS total_enrollments,
    count(DISTINCT student_id) AS student_count,
    lag(count(*), 1, 0) OVER (PARTITION BY program_id ORDER BY term) AS previous_enrollments
FROM valid_enrollments
JOIN students USING (student_id)
LEFT JOIN programs USING (program_id)
GROUP BY program_id, term, program_name
