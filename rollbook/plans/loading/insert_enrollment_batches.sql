WITH inserts AS (
    SELECT DISTINCT change_id, batch_id, student_id, course_id, upper(rtrim(term, ' ')) AS term
    FROM enrollment_changes
    WHERE change_kind = 'insert'
),
judged AS (
    SELECT
        batch_id,
        regexp_full_match(i.term, '[12][0-9]S[12]')
            AND i.student_id IN (SELECT student_id FROM students)
            AND i.course_id IN (SELECT course_id FROM courses)
            AND e.term IS NULL
            AND count(*) OVER (PARTITION BY batch_id, i.student_id, i.course_id, i.term) = 1 AS good
    FROM inserts i
    LEFT JOIN valid_enrollments e USING (student_id, course_id, term)
)
SELECT
    batch_id,
    count(*) AS batch_rows,
    count(*) FILTER (good IS NOT TRUE) AS bad_rows,
    bad_rows = 0 AS accepted
FROM judged
GROUP BY batch_id
