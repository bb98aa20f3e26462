SELECT level, place, count(*) AS clicks,
    count(*) FILTER (product_status = 'Self') AS self_clicks,
    count(*) FILTER (product_status = 'Third Party') AS third_party_clicks,
    count(*) FILTER (product_status IS NULL) AS unknown_clicks,
    count(DISTINCT pid) AS products
FROM (
    SELECT pid, product_status, unnest(['city', 'area', 'tier', 'all']) AS level,
        unnest([city_id::VARCHAR, area, area_level, 'all']) AS place
    FROM actions JOIN tiered_city USING (city_id) JOIN sold_product ON pid = click_product_id
)
GROUP BY ALL
