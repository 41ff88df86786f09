SELECT 'age' AS rule_name, student_id AS row_id, age::VARCHAR AS bad_value
FROM students
WHERE age < 16
UNION ALL
SELECT 'credits', course_id, credits::VARCHAR FROM courses WHERE credits NOT BETWEEN 1 AND 10
UNION ALL
SELECT 'term', student_id, term
FROM enrollments
WHERE NOT regexp_full_match(upper(rtrim(term, ' ')), '[12][0-9]S[12]')
UNION ALL
SELECT 'json', write_id, payload
FROM app_event_writes
WHERE write_id IN (SELECT write_id FROM parsed_writes WHERE NOT is_json)
