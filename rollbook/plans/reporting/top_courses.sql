SELECT
    (row_number() OVER (ORDER BY count(*) DESC, course_id))::INTEGER AS place,
    course_id,
    course_name,
    count(*) AS total
FROM valid_enrollments
LEFT JOIN courses USING (course_id)
GROUP BY course_id, course_name
QUALIFY place <= 10
