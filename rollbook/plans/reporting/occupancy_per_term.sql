SELECT term, count(*) AS total_enrollments FROM valid_enrollments GROUP BY term
