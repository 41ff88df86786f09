SELECT
    student_id,
    first_name || ' ' || last_name AS full_name,
    (SELECT program_name FROM programs WHERE program_id = s.program_id) AS program_name,
    (SELECT phone FROM contacts WHERE contact_id = s.contact_id) AS phone,
    (
        SELECT count(DISTINCT lower(rtrim(language_name, ' ')))
        FROM student_languages
        WHERE student_id = s.student_id
    ) AS language_count,
    (SELECT count(*) FROM valid_enrollments WHERE student_id = s.student_id) AS enrollment_count,
    (SELECT max(term) FROM valid_enrollments WHERE student_id = s.student_id) AS last_term
FROM students s
