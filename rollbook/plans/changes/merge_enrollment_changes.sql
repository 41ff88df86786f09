SELECT *, 'kept' AS outcome FROM (FROM valid_enrollments INTERSECT FROM changed_enrollments)
UNION ALL
SELECT *, 'inserted' FROM (FROM changed_enrollments EXCEPT FROM valid_enrollments)
UNION ALL
SELECT *, 'deleted' FROM (FROM valid_enrollments EXCEPT FROM changed_enrollments)
