WITH trial AS (SELECT unnest([5, 10, 25, 50, 100, 200]) AS threshold),
judged AS (
    SELECT threshold, userid, slot,
        min(slot) FILTER (total > threshold) OVER (PARTITION BY threshold, userid) AS banned_at
    FROM trial LEFT JOIN counted_click ON true
)
SELECT threshold, count(DISTINCT userid) FILTER (banned_at IS NOT NULL) AS new_bans,
    count(userid) FILTER (banned_at IS NULL OR slot <= banned_at) AS accepted_clicks,
    (SELECT count(*) FROM clicks) - accepted_clicks AS dropped_clicks
FROM judged
GROUP BY threshold
