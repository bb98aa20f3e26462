WITH visit AS (
    SELECT session_id, action_time, page_id FROM actions
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id)
),
route AS (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY action_time, page_id ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS pages
    FROM visit
),
counted AS (
    SELECT array_to_string(pages, '_') AS path, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
    FROM route WHERE len(pages) = 4
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sessions DESC, occurrences DESC, path)::INT AS rn, * FROM counted QUALIFY rn <= 100
