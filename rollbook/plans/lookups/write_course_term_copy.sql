SELECT course_id, term, student_id FROM valid_enrollments
