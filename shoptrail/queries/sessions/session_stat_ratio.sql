SELECT * REPLACE ('task-1' AS taskid) FROM (SELECT * FROM visit_share_row WHERE taskid IS NULL)
