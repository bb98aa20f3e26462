SELECT *
FROM whole_session JOIN (
    SELECT session_id,
        CASE
            WHEN max(date) < DATE '2019-12-12' THEN 'kept'
            WHEN min(date) >= DATE '2019-12-12' THEN 'inserted'
            ELSE 'merged'
        END AS change
    FROM actions
    GROUP BY session_id
) USING (session_id)
