SELECT * FROM known_session WHERE sex = 'female'
