SELECT
    student_id,
    term,
    program_id,
    sum(credits)::BIGINT AS total_credits,
    dense_rank() OVER (PARTITION BY program_id, term ORDER BY total_credits DESC) AS credit_rank,
    lag(total_credits, 1, 0) OVER (PARTITION BY student_id ORDER BY term) AS previous_credits
FROM valid_enrollments
JOIN students USING (student_id)
JOIN courses USING (course_id)
WHERE credits BETWEEN 1 AND 10
GROUP BY student_id, term, program_id
