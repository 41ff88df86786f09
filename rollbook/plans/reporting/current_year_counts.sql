SELECT course_id, count(*) AS total FROM valid_enrollments WHERE term LIKE '24%' GROUP BY course_id
