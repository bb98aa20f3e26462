WITH credited AS (
    SELECT adid, count(*) AS payments, count(DISTINCT user_id) AS payers
    FROM actions ASOF JOIN (SELECT userid, ts, min(adid) AS adid FROM clicks GROUP BY ALL)
        ON user_id = userid AND action_time >= ts
    WHERE is_payment AND ts >= action_time - INTERVAL 1 HOUR
    GROUP BY adid
)
SELECT adid, clicked AS clicks, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers,
    coalesce(payments, 0) / clicked AS payments_per_click
FROM (SELECT adid, count(*) AS clicked FROM clicks GROUP BY adid) LEFT JOIN credited USING (adid)
