SELECT *, payCount / nullif(clickCount, 0) AS pay_per_click FROM cohort_category
