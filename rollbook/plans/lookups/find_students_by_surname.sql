SELECT student_id, first_name || ' ' || last_name AS full_name
FROM students
WHERE lower(rtrim(last_name, ' ')) = 'quelmán'
