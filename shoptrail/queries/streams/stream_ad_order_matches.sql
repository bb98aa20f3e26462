SELECT DISTINCT record_id, session_id, action_time AS order_time, userid, adid,
    epoch_ms(action_time) - epoch_ms(ts) AS delay_ms
FROM clicks JOIN actions ON user_id = userid AND action_time BETWEEN ts AND ts + INTERVAL 30 MINUTE
WHERE is_order
