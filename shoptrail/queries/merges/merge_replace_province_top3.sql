SELECT date, province, adid, clickCount,
    CASE
        WHEN sum(clickCount - earlier) OVER (PARTITION BY date, province) = 0 THEN 'kept'
        WHEN earlier > 0 AND row_number() OVER (PARTITION BY date, province ORDER BY earlier DESC, adid) <= 3
            THEN 'stayed'
        ELSE 'entered'
    END AS change
FROM (
    SELECT date, province, adid, count(*) AS clickCount, count(*) FILTER (before_cut) AS earlier
    FROM clicks GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY clickCount DESC, adid) <= 3
