SELECT date, province, city, adid, count(*) AS clickCount, nullif(count(*) FILTER (before_cut), 0) AS previous_count,
    CASE WHEN bool_and(before_cut) THEN 'kept' WHEN bool_or(before_cut) THEN 'overwritten' ELSE 'inserted' END AS change
FROM clicks
GROUP BY ALL
