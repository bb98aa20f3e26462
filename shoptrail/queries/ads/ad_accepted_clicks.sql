SELECT record_id, ts, province, city, userid, adid FROM accepted
