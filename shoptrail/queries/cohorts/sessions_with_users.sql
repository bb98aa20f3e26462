SELECT * FROM known_session
