SELECT 'contacts' AS table_name, contact_id AS key_id, count(*) AS referencing_rows
FROM contacts JOIN students USING (contact_id)
WHERE phone IS NULL
GROUP BY contact_id
UNION ALL
SELECT 'programs', program_id, count(*)
FROM programs JOIN students USING (program_id)
WHERE program_name ILIKE '%plan antiguo%'
GROUP BY program_id
