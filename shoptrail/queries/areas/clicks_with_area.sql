SELECT city_id, pid, count(*) AS click_count, city_name, area FROM located_click GROUP BY ALL
