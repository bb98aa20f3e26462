WITH different AS (
    SELECT try_cast(date AS DATE) AS date, count(*) AS different_rows
    FROM (SELECT DISTINCT * FROM checked_action WHERE reason IS NULL)
    GROUP BY ALL
)
SELECT date, count(*) AS actions, count(*) - min(different_rows) AS repeats,
    count(*) FILTER (action_time::DATE < date) AS late,
    count(*) FILTER (user_id IS NULL) AS guests,
    count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_users,
    count(click_product_id) FILTER (click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_products,
    count(city_id) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_cities
FROM actions JOIN different USING (date)
GROUP BY date
