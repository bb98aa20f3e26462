WITH audience AS (
    SELECT adid, CASE WHEN sex IN ('male', 'female') THEN sex ELSE 'unknown' END AS sex,
        CASE
            WHEN age BETWEEN 0 AND 19 THEN '0-19' WHEN age BETWEEN 20 AND 34 THEN '20-34'
            WHEN age BETWEEN 35 AND 50 THEN '35-50' WHEN age > 50 THEN '51+' ELSE 'unknown'
        END AS age_band,
        userid
    FROM clicks ANTI JOIN prior_blacklist USING (userid) LEFT JOIN user_info ON user_id = userid
)
SELECT adid, sex, age_band, count(*) AS clicks, count(DISTINCT userid) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY adid) AS click_share
FROM audience
GROUP BY adid, sex, age_band
