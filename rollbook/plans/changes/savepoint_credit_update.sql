WITH steps AS (
    SELECT
        course_id,
        credits::INTEGER AS credits_before,
        CASE WHEN course_id <= 3 THEN 1 WHEN course_id <= 6 THEN 2 ELSE 0 END AS step,
        (bool_or(credits_before + 1 NOT BETWEEN 1 AND 10) OVER (PARTITION BY step)) IS NOT TRUE
            AS holds
    FROM courses
)
SELECT
    course_id,
    credits_before,
    credits_before + (holds AND step > 0)::INTEGER AS credits_pending,
    credits_before + (holds AND step = 1)::INTEGER AS credits
FROM steps
