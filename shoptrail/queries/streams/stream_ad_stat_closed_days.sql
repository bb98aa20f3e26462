SELECT date, province, city, adid,
    count(*) FILTER (arrived_at < ts::DATE + INTERVAL 48 HOUR) AS clickCount,
    count(*) FILTER (arrived_at >= ts::DATE + INTERVAL 48 HOUR) AS late_clicks
FROM clicks
GROUP BY ALL
