SELECT * FROM known_session
WHERE session_id IN (
        SELECT session_id FROM session_action WHERE search_keyword IN ('velko', 'velkorin', '岚纹', 'zunpel', '澄砾灯')
    )
    AND session_id IN (SELECT session_id FROM session_action WHERE click_category_id IN (1, 2, 4, 5, 8))
