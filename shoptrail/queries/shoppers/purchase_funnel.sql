WITH searched AS (
    SELECT session_id, min(action_time) AS searched_at FROM actions WHERE is_search GROUP BY ALL
),
clicked AS (
    SELECT session_id, min(action_time) AS clicked_at FROM actions JOIN searched USING (session_id)
    WHERE is_click AND action_time >= searched_at GROUP BY ALL
),
ordered AS (
    SELECT session_id, min(action_time) AS ordered_at FROM actions JOIN clicked USING (session_id)
    WHERE is_order AND action_time >= clicked_at GROUP BY ALL
),
paid AS (
    SELECT session_id, min(action_time) AS paid_at FROM actions JOIN ordered USING (session_id)
    WHERE is_payment AND action_time >= ordered_at GROUP BY ALL
)
SELECT start_time::DATE AS day, count(*) AS sessions, count(searched_at) AS searched, count(clicked_at) AS clicked,
    count(ordered_at) AS ordered, count(paid_at) AS paid
FROM whole_session
    LEFT JOIN searched USING (session_id) LEFT JOIN clicked USING (session_id)
    LEFT JOIN ordered USING (session_id) LEFT JOIN paid USING (session_id)
GROUP BY ALL
