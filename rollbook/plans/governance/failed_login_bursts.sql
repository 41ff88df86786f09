WITH attempts AS (
    SELECT
        lower(rtrim(actor_name, ' ')) AS login_name,
        logged_at,
        client_host,
        lag(logged_at) OVER (PARTITION BY login_name ORDER BY logged_at) AS previous_at
    FROM (SELECT DISTINCT * FROM security_log)
    WHERE action_name = 'login_failed' AND actor_name IS NOT NULL
),
runs AS (
    SELECT
        *,
        count(*) FILTER (logged_at > previous_at + INTERVAL 5 MINUTE)
            OVER (PARTITION BY login_name ORDER BY logged_at) AS run
    FROM attempts
)
SELECT
    login_name,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at,
    count(*) AS failures,
    count(DISTINCT client_host) AS host_count
FROM runs
GROUP BY login_name, run
HAVING failures >= 5
