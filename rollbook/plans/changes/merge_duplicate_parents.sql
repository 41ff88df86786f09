WITH named AS (
    SELECT 'programs' AS table_name, program_id AS id, program_name AS name FROM programs
    UNION ALL SELECT 'courses', course_id, course_name FROM courses
    UNION ALL SELECT 'contacts', contact_id, email FROM contacts
    UNION ALL SELECT 'students', student_id, email FROM students
),
moves AS (
    SELECT
        table_name,
        id AS removed_id,
        min(id) OVER (PARTITION BY table_name, lower(rtrim(name, ' '))) AS surviving_id
    FROM named
    WHERE lower(rtrim(name, ' ')) NOT IN ('', 'sin-correo@campus.example')
    QUALIFY id <> surviving_id
),
final_students AS (
    SELECT
        coalesce(p.surviving_id, program_id) AS program,
        coalesce(c.surviving_id, contact_id) AS contact
    FROM students
    LEFT JOIN moves p ON p.table_name = 'programs' AND p.removed_id = program_id
    LEFT JOIN moves c ON c.table_name = 'contacts' AND c.removed_id = contact_id
    WHERE student_id NOT IN (SELECT removed_id FROM moves WHERE table_name = 'students')
),
final_enrollments AS (
    SELECT DISTINCT
        coalesce(s.surviving_id, student_id) AS student,
        coalesce(c.surviving_id, course_id) AS course,
        lower(rtrim(term, ' '))
    FROM enrollments
    LEFT JOIN moves s ON s.table_name = 'students' AND s.removed_id = student_id
    LEFT JOIN moves c ON c.table_name = 'courses' AND c.removed_id = course_id
),
final_languages AS (
    SELECT DISTINCT coalesce(surviving_id, student_id) AS student, lower(rtrim(language_name, ' '))
    FROM student_languages
    LEFT JOIN moves ON table_name = 'students' AND removed_id = student_id
),
references_before AS (
    SELECT 'programs' AS parent, program_id AS id FROM students
    UNION ALL SELECT 'contacts', contact_id FROM students
    UNION ALL SELECT 'courses', course_id FROM enrollments
    UNION ALL SELECT 'students', student_id FROM enrollments
    UNION ALL SELECT 'students', student_id FROM student_languages
),
references_after AS (
    SELECT 'programs' AS parent, program AS id FROM final_students
    UNION ALL SELECT 'contacts', contact FROM final_students
    UNION ALL SELECT 'courses', course FROM final_enrollments
    UNION ALL SELECT 'students', student FROM final_enrollments
    UNION ALL SELECT 'students', student FROM final_languages
)
SELECT
    *,
    (SELECT count(*) FROM references_before WHERE parent = table_name AND id = removed_id)
        AS moved_rows,
    (SELECT count(*) FROM references_after WHERE parent = table_name AND id = surviving_id)
        AS survivor_rows
FROM moves
