SELECT student_id, course_id, term
FROM enrollments e
WHERE NOT EXISTS (
    FROM enrollment_changes c
    WHERE c.change_kind = 'delete'
      AND c.student_id = e.student_id
      AND c.course_id = e.course_id
      AND upper(rtrim(c.term, ' ')) = upper(rtrim(e.term, ' '))
)
