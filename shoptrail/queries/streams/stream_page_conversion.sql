WITH move AS (
    SELECT action_time::DATE AS day, page_id,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
    FROM actions
),
counted AS (
    SELECT day, step, count(*) FILTER (page_id = step AND next_page = step + 1) AS transitions,
        count(*) FILTER (page_id = 1) AS entries
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM move)
    GROUP BY ALL
)
SELECT day, step, step || '_' || (step + 1) AS pageSplit, transitions,
    transitions / nullif(lag(transitions, 1, entries) OVER (PARTITION BY day ORDER BY step), 0) AS ratio
FROM counted
