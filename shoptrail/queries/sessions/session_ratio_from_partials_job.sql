SELECT * REPLACE ('task-2' AS taskid) FROM (SELECT * FROM visit_share_row WHERE taskid IS NULL)
