SELECT session_id, action_time, from_page, to_page, count(*) AS moves
FROM report_move
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
GROUP BY ALL
