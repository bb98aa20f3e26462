SELECT * FROM listed_action SEMI JOIN cohort USING (session_id)
WHERE date > DATE '2019-12-01' AND date < DATE '2019-12-31'
