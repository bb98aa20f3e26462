WITH ranked AS (
    SELECT date,
        row_number() OVER (
            PARTITION BY date ORDER BY sum(clicked) DESC, sum(ordered) DESC, sum(paid) DESC, categoryid
        )::INT AS rn,
        categoryid, sum(clicked)::BIGINT AS clickCount, sum(ordered)::BIGINT AS orderCount,
        sum(paid)::BIGINT AS payCount
    FROM category_entry
    GROUP BY date, categoryid
)
SELECT today.*, before.rn AS previous_rn
FROM ranked today LEFT JOIN ranked before ON before.date = today.date - 1 AND before.categoryid = today.categoryid
WHERE today.rn <= 10
