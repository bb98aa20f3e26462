SELECT date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute, adid, count(*) AS clickCount
FROM clicks
GROUP BY ALL
