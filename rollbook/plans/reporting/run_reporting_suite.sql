WITH marked AS (
    SELECT
        *,
        student_id IN (SELECT student_id FROM students) AS known_student,
        course_id IN (SELECT course_id FROM courses) AS known_course,
        term = max(term) OVER (PARTITION BY student_id) AS is_latest
    FROM valid_enrollments
)
SELECT 'per_course' AS output_name, count(DISTINCT course_id) AS row_count, count(*) AS total
FROM marked
UNION ALL
SELECT 'per_student_term', count(DISTINCT (student_id, term)), count(*) FROM marked
UNION ALL
SELECT 'per_term', count(DISTINCT term), count(*) FROM marked
UNION ALL
SELECT 'load_ranking', count(DISTINCT (student_id, term)), count(*) FROM marked WHERE known_student
UNION ALL
SELECT
    'course_by_term', count(DISTINCT course_id), count(*) FILTER (term IN ('24S1', '24S2', '25S1'))
FROM marked
WHERE known_course
UNION ALL
SELECT 'latest_enrollment', count(*), count(*)
FROM marked
WHERE is_latest AND known_student AND known_course
