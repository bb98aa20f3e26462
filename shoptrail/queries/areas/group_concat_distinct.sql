SELECT pid, string_agg(DISTINCT city_label, ',' ORDER BY city_label) AS city_info FROM located_click GROUP BY pid
