WITH forms AS (
    SELECT DISTINCT application_id, lower(rtrim(email, ' ')) AS email, phone FROM applications
),
pairs AS (
    SELECT
        row_number() OVER (ORDER BY min(application_id)) AS contact_id,
        email,
        phone,
        email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1 AS shared
    FROM forms
    WHERE email IS NOT NULL OR phone IS NOT NULL
    GROUP BY email, phone
)
SELECT application_id, contact_id, p.email, p.phone, shared IS TRUE AS email_conflict
FROM forms f
LEFT JOIN pairs p ON p.email IS NOT DISTINCT FROM f.email AND p.phone IS NOT DISTINCT FROM f.phone
