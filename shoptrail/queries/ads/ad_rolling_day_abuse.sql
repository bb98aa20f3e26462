SELECT userid, adid, max(running) AS peak_24h, min(ts) FILTER (running > 100) AS first_over,
    max(that_day) AS peak_day, max(that_day) <= 100 AS missed_by_daily_rule
FROM (
    SELECT *, count(*) OVER (PARTITION BY userid, adid, date) AS that_day,
        count(*) OVER (
            PARTITION BY userid, adid ORDER BY epoch_ms(ts) RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW
        ) AS running
    FROM clicks
)
GROUP BY userid, adid
HAVING max(running) > 100
