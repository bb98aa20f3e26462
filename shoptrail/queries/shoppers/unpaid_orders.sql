WITH ordered AS (
    SELECT session_id, order_time, product_id, count(*) AS units
    FROM (SELECT session_id, action_time AS order_time, unnest(order_product_ids) AS product_id FROM actions)
    GROUP BY ALL
),
paid AS (SELECT session_id, action_time AS paid_at, unnest(pay_product_ids) AS product_id FROM actions)
SELECT session_id, order_time, product_id, units,
    count(*) FILTER (date_diff('second', order_time, paid_at) > 1800) > 0 AS paid_later
FROM ordered LEFT JOIN paid USING (session_id, product_id)
GROUP BY session_id, order_time, product_id, units
HAVING count(*) FILTER (date_diff('second', order_time, paid_at) BETWEEN 0 AND 1800) = 0
