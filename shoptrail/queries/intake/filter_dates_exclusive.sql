SELECT * FROM listed_action WHERE date > DATE '2019-12-01' AND date < DATE '2019-12-31'
