SELECT session_id, action_time, from_page, to_page, count(*) AS moves
FROM report_move
WHERE to_page IS NOT NULL
GROUP BY ALL
