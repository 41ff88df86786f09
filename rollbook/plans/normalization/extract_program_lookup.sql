SELECT
    program_id,
    lower(rtrim(program_name, ' ')) AS program_name,
    count(DISTINCT application_id) AS form_count,
    count(*) OVER (PARTITION BY program_id) > 1 AS conflicting
FROM applications
WHERE program_id IS NOT NULL AND program_name IS NOT NULL
GROUP BY 1, 2
