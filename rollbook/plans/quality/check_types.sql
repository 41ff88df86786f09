WITH texts (application_id, column_name, typed, longest) AS (
    SELECT application_id, 'first_name', first_name, 60 FROM applications
    UNION SELECT application_id, 'last_name', last_name, 60 FROM applications
    UNION SELECT application_id, 'email', email, 120 FROM applications
    UNION SELECT application_id, 'phone', phone, 20 FROM applications
    UNION SELECT application_id, 'program_name', program_name, 80 FROM applications
)
SELECT application_id, column_name, 'too_long' AS problem FROM texts WHERE length(typed) > longest
UNION
SELECT application_id, 'age_text', 'not_integer'
FROM applications
WHERE NOT regexp_full_match(age_text, ' *[+-]?[0-9]+ *')
UNION
SELECT application_id, 'age_text', 'out_of_range'
FROM applications
WHERE regexp_full_match(age_text, ' *[+-]?[0-9]+ *')
  AND (try_cast(age_text AS INTEGER) BETWEEN 0 AND 255) IS NOT TRUE
