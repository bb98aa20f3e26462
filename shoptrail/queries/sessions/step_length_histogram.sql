SELECT bucket, sessions FROM cohort_histogram WHERE measure = 'step_length'
