SELECT
    student_id,
    upper(first_name) AS given_name,
    nullif(regexp_extract(upper(last_name), '[^ ]+'), '') AS paternal_surname,
    nullif(regexp_extract(upper(trim(last_name, ' ')), '(?s) +(.*)', 1), '') AS maternal_surname
FROM students
