SELECT categoryid, payCount FROM cohort_category WHERE payCount > 0
