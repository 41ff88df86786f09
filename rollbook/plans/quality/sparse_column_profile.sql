WITH emptiness AS (
    SELECT
        'students' AS table_name,
        COLUMNS(* EXCLUDE (student_id, first_name, last_name, age, active)) IS NULL
    FROM students
    UNION ALL BY NAME
    SELECT 'contacts' AS table_name, COLUMNS(* EXCLUDE (contact_id)) IS NULL FROM contacts
    UNION ALL BY NAME
    SELECT
        'applications' AS table_name,
        COLUMNS(* EXCLUDE (application_id, submitted_at, received_at)) IS NULL
    FROM (SELECT DISTINCT * FROM applications)
    UNION ALL BY NAME
    SELECT
        'security_log' AS table_name,
        COLUMNS(* EXCLUDE (log_id, action_name, logged_at, received_at)) IS NULL
    FROM (SELECT DISTINCT * FROM security_log)
    UNION ALL BY NAME
    SELECT 'enrollment_changes' AS table_name, COLUMNS(['student_id', 'course_id', 'term']) IS NULL
    FROM (SELECT DISTINCT * FROM enrollment_changes)
    UNION ALL BY NAME
    SELECT 'app_event_writes' AS table_name, payload IS NULL AS payload
    FROM (SELECT DISTINCT * FROM app_event_writes)
    UNION ALL BY NAME
    SELECT 'catalog_objects' AS table_name, parent_id IS NULL AS parent_id FROM catalog_objects
    UNION ALL BY NAME
    SELECT 'object_dependencies' AS table_name, referenced_id IS NULL AS referenced_id
    FROM object_dependencies
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_null) AS null_rows,
    null_rows >= 0.6 * row_count AS is_sparse
FROM (UNPIVOT emptiness ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE is_null)
GROUP BY table_name, column_name
