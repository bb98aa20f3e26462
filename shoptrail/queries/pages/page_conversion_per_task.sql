WITH path_task AS (
    SELECT taskid, first_day, last_day, try_cast(string_split(path, ',') AS BIGINT[]) AS pages
    FROM task WHERE status = 'ok'
),
move AS (
    SELECT taskid, page_id,
        lead(page_id) OVER (PARTITION BY taskid, session_id ORDER BY action_time, page_id) AS next_page
    FROM path_task JOIN actions ON date BETWEEN first_day AND last_day
),
counted AS (
    SELECT taskid, step, pages[step] || '_' || pages[step + 1] AS pageSplit,
        count(*) FILTER (page_id = pages[step] AND next_page = pages[step + 1]) AS transitions,
        count(*) FILTER (page_id = pages[1]) AS entries
    FROM (SELECT *, unnest(range(1, len(pages)))::INT AS step FROM path_task) LEFT JOIN move USING (taskid)
    GROUP BY ALL
)
SELECT taskid, step, pageSplit, transitions,
    transitions / nullif(lag(transitions, 1, entries) OVER (PARTITION BY taskid ORDER BY step), 0) AS ratio
FROM counted
