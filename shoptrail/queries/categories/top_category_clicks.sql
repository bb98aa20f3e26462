SELECT categoryid, session_id, clickCount FROM leading_category_session
