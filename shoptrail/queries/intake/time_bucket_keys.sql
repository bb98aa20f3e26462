SELECT session_id, page_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS action_time,
    strftime(ts, '%Y%m%d') AS date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute,
    strftime(ts, '%Y-%m-%d_%H') AS date_hour, strftime(ts, '%Y%m%d%H%M') AS minute_key
FROM (SELECT session_id, page_id, action_time AS ts FROM actions)
