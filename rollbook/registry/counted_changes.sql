SELECT DISTINCT
    change_id, change_kind, changed_at, student_id, course_id, upper(rtrim(term, ' ')) AS term
FROM enrollment_changes
WHERE change_kind IN ('insert', 'delete')
  AND student_id IS NOT NULL
  AND course_id IS NOT NULL
  AND regexp_full_match(upper(rtrim(term, ' ')), '[12][0-9]S[12]')
