SELECT * FROM listed_action WHERE date BETWEEN DATE '2019-12-01' AND DATE '2019-12-31'
