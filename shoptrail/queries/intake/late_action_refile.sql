SELECT day,
    count(*) FILTER (date = day) AS rows_before,
    count(*) FILTER (action_time::DATE != day) AS moved_out,
    count(*) FILTER (date != day) AS moved_in,
    count(*) FILTER (action_time::DATE = day) AS rows_after
FROM (SELECT date, action_time, unnest(list_distinct([date, action_time::DATE])) AS day FROM actions)
GROUP BY day
