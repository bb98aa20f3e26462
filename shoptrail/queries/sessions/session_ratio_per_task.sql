SELECT * FROM visit_share_row WHERE taskid IS NOT NULL
