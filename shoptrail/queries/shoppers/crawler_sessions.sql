SELECT session_id, min(user_id) AS user_id, count(*) AS actions, max(recent) AS peak_actions,
    count(DISTINCT page_id) AS pages, count(*) / (SELECT count(*) FROM actions) AS action_share
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY action_time RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW
    ) AS recent
    FROM actions
)
GROUP BY session_id
HAVING count(*) > 300 OR max(recent) > 30
