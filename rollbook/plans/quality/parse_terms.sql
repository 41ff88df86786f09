SELECT
    term AS raw_term,
    count(*) AS row_count,
    regexp_full_match(upper(term), '[12][0-9]S[12] *') AS well_formed,
    CASE WHEN well_formed THEN 2000 + try_cast(term[1:2] AS INTEGER) END AS term_year,
    CASE WHEN well_formed THEN try_cast(term[4] AS INTEGER) END AS semester,
    term_year = 2024 AS in_current_year
FROM enrollments
GROUP BY term
