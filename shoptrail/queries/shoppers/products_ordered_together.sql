WITH basket AS (SELECT list_distinct(order_product_ids) AS items FROM actions WHERE len(order_product_ids) > 0),
item AS (SELECT unnest(items) AS product_id, items FROM basket),
held AS (SELECT product_id, count(*) AS baskets FROM item GROUP BY ALL),
pair AS (
    SELECT product_id, other_id, count(*) AS together
    FROM (SELECT product_id, unnest(items) AS other_id FROM item)
    WHERE product_id != other_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT pair.product_id, row_number() OVER (PARTITION BY pair.product_id ORDER BY together DESC, other_id)::INT AS rn,
    other_id, together, together / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(*) FROM basket)) AS lift
FROM pair JOIN held own USING (product_id) JOIN held other ON other.product_id = other_id
QUALIFY rn <= 5
