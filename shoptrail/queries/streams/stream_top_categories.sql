SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, categoryid
    )::INT AS rn,
    categoryid, sum(clicked)::BIGINT AS clickCount, sum(ordered)::BIGINT AS orderCount, sum(paid)::BIGINT AS payCount
FROM (SELECT *, date_trunc('hour', action_time) AS hour_start FROM category_entry)
GROUP BY hour_start, categoryid
QUALIFY rn <= 3
