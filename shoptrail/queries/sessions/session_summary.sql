SELECT * FROM whole_session
