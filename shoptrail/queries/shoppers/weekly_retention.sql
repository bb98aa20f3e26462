WITH first_seen AS (
    SELECT *, count(*) OVER (PARTITION BY first_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', min(date))::DATE AS first_week
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id
    )
)
SELECT first_week, ((date - first_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS users,
    min(cohort_users) AS cohort_users, count(DISTINCT user_id) / min(first_seen.cohort_users) AS retention
FROM actions JOIN first_seen USING (user_id)
GROUP BY ALL
