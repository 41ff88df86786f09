SELECT DISTINCT student_id, course_id, upper(rtrim(term, ' ')) AS term
FROM enrollments
WHERE student_id IS NOT NULL
  AND course_id IS NOT NULL
  AND regexp_full_match(upper(rtrim(term, ' ')), '[12][0-9]S[12]')
