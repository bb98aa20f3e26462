SELECT arrived_at::DATE AS arrival_day, count(*) AS clicks,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 4999) AS under_5s,
    count(*) FILTER (delay BETWEEN 5000 AND 59999) AS under_1m,
    count(*) FILTER (delay BETWEEN 60000 AND 3599999) AS under_1h,
    count(*) FILTER (delay BETWEEN 3600000 AND 86399999) AS under_1d,
    count(*) FILTER (delay >= 86400000) AS older,
    max(delay) AS max_delay_ms
FROM (SELECT arrived_at, epoch_us(arrived_at) // 1000 - epoch_ms(ts) AS delay FROM clicks)
GROUP BY ALL
