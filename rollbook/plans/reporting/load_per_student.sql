SELECT student_id, term, count(*) AS total_courses FROM valid_enrollments GROUP BY student_id, term
