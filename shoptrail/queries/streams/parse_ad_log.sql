SELECT record_id, ts, province, city, userid, adid, date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute,
    strftime(ts, '%Y-%m-%d_%H') AS date_hour, strftime(ts, '%Y%m%d%H%M') AS minute_key
FROM clicks
