SELECT
    student_id,
    first_name || ' ' || last_name AS full_name,
    lower(rtrim(full_name, ' ')) AS name_key
FROM students
