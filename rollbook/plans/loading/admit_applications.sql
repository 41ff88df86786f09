WITH forms AS (
    SELECT DISTINCT
        application_id, first_name, last_name, email, program_id,
        lower(rtrim(email, ' ')) AS email_key,
        try_cast(regexp_extract(age_text, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS age
    FROM applications
),
checked AS (
    SELECT
        *,
        CASE
            WHEN (length(first_name) <= 60 AND length(last_name) <= 60) IS NOT TRUE THEN 'bad_name'
            WHEN (age BETWEEN 16 AND 255) IS NOT TRUE THEN 'bad_age'
            WHEN length(email) > 120 THEN 'bad_email'
            WHEN program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM programs)
            THEN 'unknown_program'
        END AS fault
    FROM forms
),
admitted AS (
    SELECT *
    FROM checked f
    WHERE fault IS NULL
      AND NOT EXISTS (
          FROM students s WHERE lower(rtrim(s.email, ' ')) IS NOT DISTINCT FROM f.email_key
      )
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY application_id) = 1
)
SELECT
    application_id,
    'admitted' AS status,
    (SELECT coalesce(max(student_id), 0) FROM students)
        + row_number() OVER (ORDER BY application_id) AS student_id,
    first_name || ' ' || last_name AS full_name,
    age,
    true AS active
FROM admitted
UNION ALL
SELECT application_id, coalesce(fault, 'email_taken'), NULL, NULL, NULL, NULL
FROM checked ANTI JOIN admitted USING (application_id)
