WITH described AS (
    SELECT *, session_id IN (SELECT session_id FROM actions WHERE is_payment) AS paid,
        CASE
            WHEN age BETWEEN 0 AND 19 THEN '0-19' WHEN age BETWEEN 20 AND 34 THEN '20-34'
            WHEN age BETWEEN 35 AND 50 THEN '35-50' WHEN age > 50 THEN '51+'
        END AS age_band
    FROM whole_session JOIN user_info USING (user_id)
)
SELECT dimension, coalesce(nullif(value, ''), 'unknown') AS segment, count(*) AS sessions,
    count(DISTINCT user_id) AS users, avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length,
    avg(paid::INT) AS paid_share
FROM (
    SELECT *, unnest(['sex', 'professional', 'city', 'age_band', 'all']) AS dimension,
        unnest([sex, professional, city, age_band, 'all']) AS value
    FROM described
)
GROUP BY ALL
