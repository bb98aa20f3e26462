SELECT strftime(action_time, '%Y-%m-%d_%H') AS date_hour, count(*) AS actions,
    count(*) FILTER (is_search) AS searches, count(*) FILTER (is_click) AS clicks,
    count(*) FILTER (is_order) AS orders, count(*) FILTER (is_payment) AS payments,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) FILTER (action_time = start_time) AS started_sessions
FROM (SELECT *, min(action_time) OVER (PARTITION BY session_id) AS start_time FROM actions)
GROUP BY ALL
