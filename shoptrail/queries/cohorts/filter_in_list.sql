SELECT * FROM known_session
WHERE professional IN ('clerk', 'student', 'teacher', 'driver', 'nurse', 'engineer')
    AND city IN ('Velmora', 'Tarnwick', 'Oshulin', 'Brenzau', '岚汐城', 'Quorrin')
