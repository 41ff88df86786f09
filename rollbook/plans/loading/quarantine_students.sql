SELECT
    student_id,
    concat_ws(
        ',',
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR age IS NULL OR active IS NULL
            THEN 'required'
        END,
        CASE
            WHEN length(first_name) > 60 OR length(last_name) > 60 OR length(s.email) > 120
            THEN 'length'
        END,
        CASE WHEN age NOT BETWEEN 16 AND 255 THEN 'age' END,
        CASE WHEN count(*) OVER (PARTITION BY lower(rtrim(s.email, ' '))) > 1 THEN 'email' END,
        CASE WHEN s.program_id IS NOT NULL AND p.program_id IS NULL THEN 'program' END,
        CASE WHEN s.contact_id IS NOT NULL AND c.contact_id IS NULL THEN 'contact' END
    ) AS reasons,
    reasons = '' AS accepted
FROM students s
LEFT JOIN programs p USING (program_id)
LEFT JOIN contacts c USING (contact_id)
