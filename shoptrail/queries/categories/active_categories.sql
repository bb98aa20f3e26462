SELECT categoryid FROM cohort_category
