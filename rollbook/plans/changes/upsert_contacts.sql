WITH offers AS (
    SELECT
        lower(rtrim(email, ' ')) AS email_key,
        min(application_id) AS first_form,
        last(phone ORDER BY submitted_at, application_id) FILTER (phone <> '') AS offered
    FROM applications
    WHERE email_key <> ''
    GROUP BY 1
),
known AS (SELECT *, lower(rtrim(email, ' ')) AS email_key FROM contacts)
SELECT
    contact_id,
    email,
    coalesce(offered, known.phone) AS phone,
    if(offered IS NULL OR offered = known.phone, 'unchanged', 'updated') AS outcome
FROM known
LEFT JOIN offers USING (email_key)
UNION ALL
SELECT
    (SELECT coalesce(max(contact_id), 0) FROM contacts) + row_number() OVER (ORDER BY first_form),
    email_key,
    offered,
    'inserted'
FROM offers ANTI JOIN known USING (email_key)
