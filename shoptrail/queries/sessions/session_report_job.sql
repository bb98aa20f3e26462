WITH quota AS (
    SELECT least(hour_sessions, 1 + floor(
        hour_sessions / sum(hour_sessions) OVER (PARTITION BY day) * (100 // count(DISTINCT day) OVER ())
    )) AS drawn
    FROM cohort_hour
)
SELECT 'task-1' AS taskid, categoryid, orderRn, session_id AS sessionid, clicker.clickCount,
    category.clickCount AS category_clicks, orderCount AS category_orders, payCount AS category_pays,
    (SELECT count(*) FROM cohort) AS session_count, (SELECT sum(drawn)::BIGINT FROM quota) AS sample_rows
FROM leading_category_session clicker JOIN leading_category category USING (categoryid)
WHERE orderRn <= 10
