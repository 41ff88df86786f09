WITH pairs AS (
    SELECT DISTINCT lower(rtrim(email, ' ')), phone
    FROM applications
    WHERE email IS NOT NULL OR phone IS NOT NULL
),
spoken AS (
    SELECT DISTINCT application_id, lower(rtrim(entry.language_name, ' ')) AS name
    FROM (SELECT application_id, unnest(languages) AS entry FROM applications)
    WHERE name <> '' AND entry.language_level IS NOT NULL
),
program_names AS (
    SELECT count(*) OVER (PARTITION BY program_id) AS spellings
    FROM applications
    WHERE program_id IS NOT NULL AND program_name IS NOT NULL
    GROUP BY program_id, lower(rtrim(program_name, ' '))
)
SELECT 'applicants' AS table_name, count(DISTINCT application_id) AS row_count FROM applications
UNION ALL SELECT 'contacts', count(*) FROM pairs
UNION ALL SELECT 'applicant_languages', count(*) FROM spoken
UNION ALL SELECT 'program_lookup', count(*) FROM program_names WHERE spellings = 1
UNION ALL SELECT 'program_conflicts', count(*) FROM program_names WHERE spellings > 1
