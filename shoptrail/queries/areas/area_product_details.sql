SELECT * FROM area_product JOIN sold_product USING (pid)
