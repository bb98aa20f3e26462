SELECT city_id, click_product_id AS pid FROM report_action WHERE click_product_id IS NOT NULL
