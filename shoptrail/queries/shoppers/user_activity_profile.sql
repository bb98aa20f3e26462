WITH favourite AS (
    SELECT user_id, click_category_id AS top_category
    FROM actions WHERE click_category_id IS NOT NULL
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT date) AS active_days,
    count(*) FILTER (is_search) AS searches, count(*) FILTER (is_click) AS clicks,
    count(*) FILTER (is_order) AS orders, count(*) FILTER (is_payment) AS payments,
    min(action_time) AS first_seen, max(action_time) AS last_seen,
    max(action_time) FILTER (is_payment) AS last_payment, min(top_category) AS top_category
FROM user_info LEFT JOIN actions USING (user_id) LEFT JOIN favourite USING (user_id)
GROUP BY user_id
