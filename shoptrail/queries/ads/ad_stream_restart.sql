SELECT table_name, date, count(*) AS row_count, sum(clickCount)::BIGINT AS clicks
FROM (
    SELECT 'ad_stat' AS table_name, date, clickCount FROM city_total
    UNION ALL SELECT 'ad_user_click_count', date, clickCount FROM user_total
    UNION ALL SELECT 'ad_province_top3', date, clickCount FROM province_leader
    UNION ALL SELECT 'ad_click_trend', date, clickCount FROM minute_total
)
GROUP BY ALL
UNION ALL
SELECT 'ad_blacklist', 'all', count(*), NULL FROM blacklist
