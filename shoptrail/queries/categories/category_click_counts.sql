SELECT categoryid, clickCount FROM cohort_category WHERE clickCount > 0
