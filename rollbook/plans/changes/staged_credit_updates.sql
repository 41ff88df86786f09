-- Only the second step can break the check, which it does if any course has ten credits.
WITH after_first AS (
    SELECT
        course_id,
        credits::INTEGER AS credits_before,
        credits_before + (credits_before BETWEEN 1 AND 3)::INTEGER AS first,
        (first BETWEEN 7 AND 10) IS TRUE AS in_second,
        (bool_or(first = 10) OVER ()) IS TRUE AS second_dropped,
        first + (in_second AND NOT second_dropped)::INTEGER AS second
    FROM courses
)
SELECT
    course_id,
    credits_before,
    second + (second BETWEEN 4 AND 6)::INTEGER AS credits,
    (in_second AND second_dropped)::INTEGER AS dropped_matches
FROM after_first
