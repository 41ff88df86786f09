WITH RECURSIVE ties AS (
    FROM (
        SELECT application_id, 'email' AS kind, lower(rtrim(email, ' ')) AS typed FROM applications
        UNION
        SELECT application_id, 'phone', lower(rtrim(phone, ' ')) FROM applications
    )
    WHERE typed NOT IN ('', 'sin-correo@campus.example', '000000')
),
labels (application_id, group_id) USING KEY (application_id) AS (
    SELECT DISTINCT application_id, application_id FROM applications
    UNION ALL
    SELECT application_id, min(lowest)
    FROM (
        SELECT kind, typed, min(group_id) AS lowest
        FROM labels JOIN ties USING (application_id)
        GROUP BY kind, typed
    )
    JOIN ties USING (kind, typed)
    JOIN recurring.labels known USING (application_id)
    WHERE lowest < known.group_id
    GROUP BY application_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
