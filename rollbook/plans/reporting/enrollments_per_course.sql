SELECT course_id, count(*) AS total FROM valid_enrollments GROUP BY course_id
