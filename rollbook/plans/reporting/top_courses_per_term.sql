SELECT
    term,
    (row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, course_id))::INTEGER AS place,
    course_id,
    course_name,
    count(*) AS total,
    count(*) / sum(count(*)) OVER (PARTITION BY term) AS term_share
FROM valid_enrollments
LEFT JOIN courses USING (course_id)
GROUP BY term, course_id, course_name
QUALIFY place <= 10
