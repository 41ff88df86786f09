SELECT
    application_id,
    lower(rtrim(a.first_name || ' ' || a.last_name, ' ')) AS name_key,
    count(DISTINCT student_id) AS namesakes,
    min(student_id) AS first_student_id
FROM applications a
JOIN students s
    ON lower(rtrim(s.first_name || ' ' || s.last_name, ' '))
        = lower(rtrim(a.first_name || ' ' || a.last_name, ' '))
WHERE (nullif(lower(rtrim(a.email, ' ')), '') = lower(rtrim(s.email, ' '))) IS NOT true
GROUP BY ALL
