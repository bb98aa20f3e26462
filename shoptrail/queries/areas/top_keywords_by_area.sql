WITH search AS (
    SELECT area, session_id,
        trim(regexp_replace(
            translate(search_keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' ') AS keyword
    FROM actions JOIN city_info USING (city_id)
)
SELECT area,
    row_number() OVER (PARTITION BY area ORDER BY count(DISTINCT session_id) DESC, count(*) DESC, keyword)::INT AS rn,
    keyword, count(DISTINCT session_id) AS sessions, count(*) AS searches
FROM search
WHERE keyword != ''
GROUP BY area, keyword
QUALIFY rn <= 10
