WITH first_attempt AS (
    SELECT
        student_id,
        bool_and(student_id > 5 OR (age::INTEGER + 1 BETWEEN 16 AND 255) IS TRUE) OVER ()
            AS first_committed,
        age::INTEGER + (first_committed AND student_id <= 5)::INTEGER AS years
    FROM students
),
second_attempt AS (
    SELECT
        *,
        (years + 1 BETWEEN 16 AND 255) IS NOT TRUE AS offends,
        NOT bool_or(offends) OVER () AS second_committed
    FROM first_attempt
)
SELECT
    student_id, years + second_committed::INTEGER AS age, offends, first_committed, second_committed
FROM second_attempt
