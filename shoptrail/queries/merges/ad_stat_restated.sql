SELECT date, province, city, adid, count(*) AS reported, count(banned_at) AS revoked,
    count(*) - count(banned_at) AS clickCount
FROM accepted
GROUP BY ALL
