WITH marked AS (
    SELECT student_id, program_id, (program_name ILIKE '%plan antiguo%') IS TRUE AS cleared
    FROM students
    LEFT JOIN programs USING (program_id)
)
SELECT student_id, if(cleared, NULL, program_id) AS program_id, cleared FROM marked
