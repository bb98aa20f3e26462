SELECT date, userid, adid, coalesce(prior.clickcount, 0) + coalesce(added, 0) AS clickCount,
    CASE WHEN prior.clickcount IS NULL THEN 'inserted' WHEN added IS NULL THEN 'kept' ELSE 'added' END AS change
FROM prior_user_click_count prior
    FULL JOIN (SELECT date, userid, adid, count(*) AS added FROM clicks GROUP BY ALL) USING (date, userid, adid)
