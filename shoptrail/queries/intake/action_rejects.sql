SELECT * FROM checked_action WHERE reason IS NOT NULL
