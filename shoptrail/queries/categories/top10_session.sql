SELECT 'task-1' AS taskid, categoryid, orderRn, session_id AS sessionid, clickCount
FROM leading_category_session
WHERE orderRn <= 10
