SELECT 'students' AS batch_name, student_id AS row_id, active, program_id, contact_id
FROM students
UNION ALL
SELECT DISTINCT 'applications', application_id, true, program_id, NULL::BIGINT
FROM applications
