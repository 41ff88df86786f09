-- DuckDB's parser also takes NaN, Infinity and trailing commas, so the text outside strings is
-- searched for those.
WITH judged AS (
    SELECT
        *,
        regexp_replace(payload, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g') AS outline,
        json_valid(payload)
            AND regexp_matches(outline, '^\s*[\[{]')
            AND NOT regexp_matches(outline, ',\s*[\]}]|[a-df-zA-DF-Z]') AS is_json
    FROM (SELECT DISTINCT * FROM app_event_writes)
),
extracted AS (
    SELECT
        *,
        list_transform(
            json_extract(
                CASE WHEN is_json THEN payload ELSE '{}' END,
                ['$.tipo', '$.origen', '$.entidad', '$.id']
            ),
            lambda v: CASE WHEN json_type(v) NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$' END
        ) AS found
    FROM judged
)
SELECT
    * EXCLUDE (outline, found),
    found[1] AS tipo,
    found[2] AS origen,
    found[3] AS entidad,
    found[4] AS entity_id
FROM extracted
