SELECT
    course_id,
    course_name,
    credits AS credits_ects,
    999 + row_number() OVER (ORDER BY course_id) AS course_code,
    (credits BETWEEN 1 AND 10) IS FALSE AS breaks_check
FROM courses
