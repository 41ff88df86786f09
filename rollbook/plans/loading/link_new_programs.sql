WITH forms AS (
    SELECT DISTINCT application_id, lower(rtrim(program_name, ' ')) AS name FROM applications
),
listed AS (
    SELECT lower(rtrim(program_name, ' ')) AS name, min(program_id) AS program_id
    FROM programs
    WHERE name <> ''
    GROUP BY 1
),
added AS (
    SELECT
        name,
        (SELECT coalesce(max(program_id), 0) FROM programs)
            + row_number() OVER (ORDER BY min(application_id)) AS program_id
    FROM forms ANTI JOIN listed USING (name)
    WHERE name <> ''
    GROUP BY name
)
SELECT
    application_id,
    coalesce(listed.program_id, added.program_id) AS program_id,
    added.program_id IS NOT NULL AS is_new
FROM forms
LEFT JOIN listed USING (name)
LEFT JOIN added USING (name)
