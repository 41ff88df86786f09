SELECT student_id, term, count(course_id) AS total_courses
FROM (SELECT DISTINCT student_id, term FROM counted_changes)
LEFT JOIN changed_enrollments USING (student_id, term)
GROUP BY student_id, term
