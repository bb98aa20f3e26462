WITH search AS (
    SELECT session_id, action_time AS searched_at, min(search_keyword) AS keyword
    FROM actions WHERE is_search GROUP BY ALL
),
credited AS (
    SELECT keyword, count(*) AS clicks, count(DISTINCT click_product_id) AS products
    FROM actions ASOF JOIN search ON actions.session_id = search.session_id AND action_time >= searched_at
    WHERE click_product_id IS NOT NULL AND date_diff('second', searched_at, action_time) <= 1800
    GROUP BY keyword
)
SELECT keyword, searches, coalesce(credited.clicks, 0) AS clicks, coalesce(products, 0) AS products
FROM (SELECT search_keyword AS keyword, count(*) AS searches FROM actions WHERE is_search GROUP BY ALL)
    LEFT JOIN credited USING (keyword)
