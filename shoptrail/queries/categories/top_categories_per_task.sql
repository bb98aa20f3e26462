SELECT taskid,
    row_number() OVER (
        PARTITION BY taskid ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, categoryid
    )::INT AS rn,
    categoryid, sum(clicked)::BIGINT AS clickCount, sum(ordered)::BIGINT AS orderCount, sum(paid)::BIGINT AS payCount
FROM task_cohort JOIN category_entry USING (session_id)
WHERE date > first_day AND date < last_day
GROUP BY taskid, categoryid
QUALIFY rn <= 10
