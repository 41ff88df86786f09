WITH loaded_programs AS (
    SELECT min(program_id) AS program_id
    FROM programs
    WHERE length(program_name) <= 80
    GROUP BY lower(rtrim(program_name, ' '))
),
loaded_courses AS (
    SELECT min(course_id) AS course_id
    FROM courses
    WHERE length(course_name) <= 100 AND credits BETWEEN 1 AND 10
    GROUP BY lower(rtrim(course_name, ' '))
),
loaded_contacts AS (
    SELECT min(contact_id) AS contact_id
    FROM contacts
    WHERE coalesce(length(email), 0) <= 120 AND coalesce(length(phone), 0) <= 20
    GROUP BY lower(rtrim(email, ' '))
),
loaded_students AS (
    SELECT min(student_id) AS student_id
    FROM students
    WHERE length(first_name) <= 60
      AND length(last_name) <= 60
      AND coalesce(length(email), 0) <= 120
      AND age BETWEEN 16 AND 255
      AND active IS NOT NULL
      AND (program_id IS NULL OR program_id IN (FROM loaded_programs))
      AND (contact_id IS NULL OR contact_id IN (FROM loaded_contacts))
    GROUP BY lower(rtrim(email, ' '))
),
loaded_languages AS (
    SELECT DISTINCT student_id, lower(rtrim(language_name, ' '))
    FROM student_languages JOIN loaded_students USING (student_id)
    WHERE length(language_name) <= 40 AND length(language_level) <= 20
),
loaded_enrollments AS (
    FROM valid_enrollments
    JOIN loaded_students USING (student_id)
    JOIN loaded_courses USING (course_id)
),
figures (table_name, rows_read, rows_loaded) AS (
    SELECT 'programs', count(*), (SELECT count(*) FROM loaded_programs) FROM programs
    UNION ALL
    SELECT 'courses', count(*), (SELECT count(*) FROM loaded_courses) FROM courses
    UNION ALL
    SELECT 'contacts', count(*), (SELECT count(*) FROM loaded_contacts) FROM contacts
    UNION ALL
    SELECT 'students', count(*), (SELECT count(*) FROM loaded_students) FROM students
    UNION ALL
    SELECT 'student_languages', count(*), (SELECT count(*) FROM loaded_languages)
    FROM student_languages
    UNION ALL
    SELECT 'enrollments', count(*), (SELECT count(*) FROM loaded_enrollments) FROM enrollments
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM figures
