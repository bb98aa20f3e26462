SELECT categoryid, orderCount FROM cohort_category WHERE orderCount > 0
