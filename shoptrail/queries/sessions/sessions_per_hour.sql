SELECT * FROM cohort_hour
