SELECT student_id, lower(rtrim(s.email, ' ')) AS email, first_name, last_name, program_id
FROM students s
SEMI JOIN applications a ON lower(rtrim(a.email, ' ')) = lower(rtrim(s.email, ' '))
WHERE rtrim(s.email, ' ') <> ''
