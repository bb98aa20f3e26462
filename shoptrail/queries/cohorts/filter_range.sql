SELECT * FROM known_session WHERE age BETWEEN 20 AND 50
