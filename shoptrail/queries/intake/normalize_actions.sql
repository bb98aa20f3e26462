SELECT * FROM listed_action
