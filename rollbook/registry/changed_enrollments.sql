SELECT student_id, course_id, term
FROM valid_enrollments ANTI JOIN counted_changes USING (student_id, course_id, term)
UNION ALL
SELECT student_id, course_id, term
FROM counted_changes
GROUP BY ALL
HAVING last(change_kind ORDER BY changed_at, change_id) = 'insert'
