WITH journey AS (
    SELECT string_agg('(' || page_id || ')', '' ORDER BY action_time, page_id) AS pages
    FROM report_action
    GROUP BY session_id
),
stage AS (
    SELECT step, array_to_string(['\(' || page || '\)' FOR page IN range(1, step + 1)], '.*') AS pattern
    FROM range(1, 8) path(step)
),
counted AS (
    SELECT step, count(pages) AS sessions FROM stage LEFT JOIN journey ON regexp_matches(pages, pattern) GROUP BY step
)
SELECT step::INT AS step, counted.step AS page_id, sessions,
    sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS of_previous,
    sessions / nullif(first_value(sessions) OVER (ORDER BY step), 0) AS of_first
FROM counted
