WITH gap AS (
    SELECT session_id, action_time, count(*) AS steps,
        date_diff('second', lag(action_time) OVER (PARTITION BY session_id ORDER BY action_time), action_time) AS idle
    FROM actions
    GROUP BY session_id, action_time
)
SELECT session_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length, sum(steps)::BIGINT AS step_length
FROM (
    SELECT *, 1 + sum(if(idle > 1800, 1, 0)) OVER (PARTITION BY session_id ORDER BY action_time)::BIGINT AS visit_no
    FROM gap
)
GROUP BY ALL
