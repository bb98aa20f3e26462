SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT session_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM actions
)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
