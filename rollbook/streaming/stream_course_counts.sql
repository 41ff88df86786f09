SELECT course_id, count(*) AS total FROM changed_enrollments GROUP BY course_id
