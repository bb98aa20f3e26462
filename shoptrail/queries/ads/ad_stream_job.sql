SELECT * FROM city_total
