WITH entries AS (
    SELECT application_id, unnest(languages) AS entry, generate_subscripts(languages, 1) AS place
    FROM (SELECT DISTINCT application_id, languages FROM applications)
)
SELECT
    application_id,
    lower(rtrim(entry.language_name, ' ')) AS language_name,
    arg_min(entry.language_level, place) AS language_level,
    count(*) AS entry_count,
    count(DISTINCT lower(rtrim(entry.language_level, ' '))) > 1 AS level_conflict
FROM entries
WHERE rtrim(entry.language_name, ' ') <> '' AND entry.language_level IS NOT NULL
GROUP BY 1, 2
