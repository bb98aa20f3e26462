WITH active AS (
    SELECT DISTINCT user_id, date AS seen, min(date) OVER (PARTITION BY user_id) AS first_seen
    FROM actions WHERE user_id IS NOT NULL
)
SELECT date,
    count(DISTINCT user_id) FILTER (seen = date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_seen = date) AS new_users
FROM (SELECT DISTINCT seen AS date FROM active) JOIN active ON seen BETWEEN date - 27 AND date
GROUP BY date
