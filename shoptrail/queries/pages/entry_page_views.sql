SELECT 1::BIGINT AS page_id, (SELECT count(*) FROM report_action WHERE report_action.page_id = 1) AS views
