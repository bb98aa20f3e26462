SELECT page_id, count(*) AS views, count(*) FILTER (place = 1) AS entries, count(*) FILTER (dwell IS NULL) AS exits,
    count(*) FILTER (place = 1 AND dwell IS NULL) AS bounces, avg(dwell) FILTER (dwell <= 1800) AS avg_dwell_seconds
FROM (
    SELECT page_id, row_number() OVER in_order AS place,
        date_diff('second', action_time, lead(action_time) OVER in_order) AS dwell
    FROM actions
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
GROUP BY page_id
