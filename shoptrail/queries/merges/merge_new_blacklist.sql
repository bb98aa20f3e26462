SELECT userid, false AS is_new FROM prior_blacklist
UNION
SELECT userid, true FROM clicks ANTI JOIN prior_blacklist USING (userid)
GROUP BY userid, date, adid HAVING count(*) > 100
