SELECT area, pid, city_info, click_count FROM area_product
