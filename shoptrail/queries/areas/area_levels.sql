SELECT city_id, pid, count(*) AS click_count, city_name, area, area_level FROM located_click GROUP BY ALL
