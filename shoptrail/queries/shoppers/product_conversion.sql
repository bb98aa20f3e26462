WITH mention AS (
    SELECT click_product_id AS product_id, 'click' AS kind, user_id FROM actions WHERE click_product_id IS NOT NULL
    UNION ALL SELECT unnest(order_product_ids), 'order', user_id FROM actions
    UNION ALL SELECT unnest(pay_product_ids), 'pay', user_id FROM actions
)
SELECT product_id, product_name, product_info.product_id IS NOT NULL AS in_catalog,
    count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS ordered_units,
    count(*) FILTER (kind = 'pay') AS paid_units, count(DISTINCT user_id) FILTER (kind = 'pay') AS buyers,
    count(*) FILTER (kind = 'pay') / nullif(count(*) FILTER (kind = 'click'), 0) AS paid_per_click
FROM mention FULL JOIN product_info USING (product_id)
GROUP BY ALL
