SELECT DISTINCT log_line, ts, province, city, userid, adid FROM clicks
