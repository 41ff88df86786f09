SELECT course_id, term, student_id, course_name, first_name || ' ' || last_name AS full_name
FROM valid_enrollments
JOIN students USING (student_id)
JOIN courses USING (course_id)
WHERE active
