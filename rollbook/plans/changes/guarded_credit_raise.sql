WITH proposed AS (
    SELECT
        course_id,
        credits AS old_credits,
        (course_name ILIKE '%data%') IS TRUE AS matched,
        CASE WHEN matched THEN (credits + ceil(credits * 0.03))::INTEGER END AS proposed_credits
    FROM courses
),
judged AS (
    SELECT
        *,
        CASE
            WHEN bool_or(proposed_credits NOT BETWEEN 1 AND 10) OVER () THEN 'rule_broken'
            WHEN count(*) FILTER (matched) OVER () > 10 THEN 'too_many_rows'
            ELSE 'committed'
        END AS outcome
    FROM proposed
)
SELECT
    course_id,
    matched,
    proposed_credits,
    if(matched AND outcome = 'committed', proposed_credits, old_credits) AS credits,
    outcome
FROM judged
