SELECT date, province, city, adid, slot AS slot_start, count(*) AS added,
    (sum(count(*)) OVER (PARTITION BY date, province, city, adid ORDER BY slot))::BIGINT AS clickCount
FROM accepted
GROUP BY date, province, city, adid, slot
