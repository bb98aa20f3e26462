SELECT * FROM sold_product
