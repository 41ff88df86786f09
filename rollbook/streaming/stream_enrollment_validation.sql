SELECT DISTINCT
    change_id,
    CASE
        WHEN student_id IS NULL OR course_id IS NULL OR term IS NULL THEN 'missing_value'
        WHEN NOT regexp_full_match(upper(term), '[12][0-9]S[12] *') THEN 'bad_term'
        WHEN student_id NOT IN (SELECT student_id FROM students) THEN 'unknown_student'
        WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_course'
        ELSE 'accepted'
    END AS status
FROM enrollment_changes
WHERE change_kind = 'insert'
