SELECT
    course_name,
    count(*) FILTER (term = '24S1') AS term_24s1,
    count(*) FILTER (term = '24S2') AS term_24s2,
    count(*) FILTER (term = '25S1') AS term_25s1
FROM valid_enrollments
JOIN courses USING (course_id)
GROUP BY course_id, course_name
