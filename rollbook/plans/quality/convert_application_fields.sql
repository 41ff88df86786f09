WITH forms AS (
    SELECT DISTINCT
        application_id,
        try_cast(regexp_extract(age_text, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS number,
        trim(signed_text, ' ') AS signed,
        try_cast(signed AS TIMESTAMP) AS moment
    FROM applications
)
SELECT
    application_id,
    application_id::VARCHAR AS id_text,
    CASE WHEN number BETWEEN 0 AND 255 THEN number END AS age,
    CASE
        WHEN year(moment) BETWEEN 1 AND 9999
            AND signed IN (strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S'))
        THEN moment
    END AS signed_at,
    year(signed_at)::INTEGER AS signed_year
FROM forms
