WITH per_user AS (
    SELECT adid, date_trunc('minute', ts) AS minute_start, userid, count(*) AS own FROM clicks GROUP BY ALL
),
per_minute AS (
    SELECT adid, minute_start, sum(own)::BIGINT AS clicks, count(*) AS users,
        first(userid ORDER BY own DESC, userid) AS top_userid,
        coalesce(sum(sum(own)) OVER (
            PARTITION BY adid ORDER BY minute_start
            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ), 0) AS hour_before
    FROM per_user
    GROUP BY adid, minute_start
)
SELECT adid, minute_start, clicks, hour_before / 60 AS baseline, users, top_userid
FROM per_minute
WHERE clicks >= 10 AND clicks * 60 > 5 * hour_before
