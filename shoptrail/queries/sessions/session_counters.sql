SELECT measure || '_' || bucket AS counter, sessions FROM cohort_histogram
UNION ALL
SELECT 'session_count', count(*) FROM cohort
