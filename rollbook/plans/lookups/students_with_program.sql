SELECT student_id, first_name, last_name, program_id, program_name
FROM students
LEFT JOIN programs USING (program_id)
