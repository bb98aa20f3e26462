SELECT * FROM cohort_histogram
UNION ALL
SELECT 'total', 'all', count(*) FROM cohort
