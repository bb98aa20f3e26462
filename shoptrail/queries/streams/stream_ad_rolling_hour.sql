SELECT *, sum(minute_clicks) OVER (
    PARTITION BY adid ORDER BY minute_start RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW
)::BIGINT AS hour_clicks
FROM (SELECT adid, date_trunc('minute', ts) AS minute_start, count(*) AS minute_clicks FROM clicks GROUP BY ALL)
