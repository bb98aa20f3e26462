-- Definitions that the queries' SQL files build on, in DuckDB's dialect. All times are UTC.
WITH checked_action AS (
    SELECT *,
        CASE
            WHEN coalesce(session_id, '') = '' THEN 'missing_session'
            WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR date < '0001' OR try_cast(date AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3])(:[0-5][0-9]){2}')
                OR action_time < '0001' OR try_cast(action_time AS TIMESTAMP) IS NULL THEN 'bad_time'
        END AS reason
    FROM user_visit_action
),
typed_action AS (
    SELECT
        try_cast(date AS DATE) AS date,
        nullif(user_id, -1) AS user_id,
        session_id,
        page_id,
        try_cast(action_time AS TIMESTAMP) AS action_time,
        nullif(search_keyword, '') AS search_keyword,
        nullif(click_category_id, -1) AS click_category_id,
        nullif(click_product_id, -1) AS click_product_id,
        lists[1] AS order_category_ids,
        lists[2] AS order_product_ids,
        lists[3] AS pay_category_ids,
        lists[4] AS pay_product_ids,
        nullif(city_id, -1) AS city_id
    FROM (
        SELECT *, [
            list_filter(
                string_split(coalesce(ids, ''), ','), lambda piece: regexp_full_match(piece, ' *[0-9]{1,18} *')
            )::BIGINT[]
            FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
        ] AS lists
        FROM checked_action
        WHERE reason IS NULL
    )
),
listed_action AS (
    SELECT * REPLACE (
        nullif(array_to_string(order_category_ids, ','), '') AS order_category_ids,
        nullif(array_to_string(order_product_ids, ','), '') AS order_product_ids,
        nullif(array_to_string(pay_category_ids, ','), '') AS pay_category_ids,
        nullif(array_to_string(pay_product_ids, ','), '') AS pay_product_ids
    )
    FROM typed_action
),
actions AS (
    SELECT *,
        search_keyword IS NOT NULL AS is_search,
        coalesce(click_category_id, click_product_id) IS NOT NULL AS is_click,
        len(order_category_ids) + len(order_product_ids) > 0 AS is_order,
        len(pay_category_ids) + len(pay_product_ids) > 0 AS is_payment
    FROM typed_action
),
category_entry AS (
    SELECT date, session_id, action_time, click_category_id AS categoryid, 1 AS clicked, 0 AS ordered, 0 AS paid
    FROM actions WHERE click_category_id IS NOT NULL
    UNION ALL SELECT date, session_id, action_time, unnest(order_category_ids), 0, 1, 0 FROM actions
    UNION ALL SELECT date, session_id, action_time, unnest(pay_category_ids), 0, 0, 1 FROM actions
),
whole_session AS (
    SELECT
        session_id,
        min(user_id) AS user_id,
        min(action_time) AS start_time,
        max(action_time) AS end_time,
        date_diff('second', min(action_time), max(action_time)) AS visit_length,
        count(*) AS step_length,
        nullif(array_to_string(list_sort(list_distinct(list(search_keyword))), ','), '') AS search_keywords,
        nullif(array_to_string(list_sort(list_distinct(list(click_category_id))), ','), '') AS click_category_ids
    FROM actions
    GROUP BY session_id
),

-- The default request. Session reports exclude its two dates; page and area reports include them.
session_action AS (
    SELECT * FROM actions WHERE date > DATE '2019-12-01' AND date < DATE '2019-12-31'
),
known_session AS (
    SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length
    FROM (
        SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
            date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS step_length
        FROM session_action
        GROUP BY session_id
    ) JOIN user_info USING (user_id)
),
cohort AS (
    SELECT * FROM known_session WHERE age BETWEEN 20 AND 50
),
length_bucket (measure, bucket, low, high) AS (
    VALUES
        ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6), ('visit_length', '7s_9s', 7, 9),
        ('visit_length', '10s_30s', 10, 29), ('visit_length', '30s_60s', 30, 59), ('visit_length', '1m_3m', 60, 179),
        ('visit_length', '3m_10m', 180, 599), ('visit_length', '10m_30m', 600, 1799),
        ('visit_length', '30m', 1800, NULL),
        ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
        ('step_length', '10_30', 10, 29), ('step_length', '30_60', 30, 60), ('step_length', '60', 61, NULL)
),
cohort_histogram AS (
    SELECT measure, bucket, count(session_id) AS sessions
    FROM length_bucket LEFT JOIN cohort
        ON if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND coalesce(high, 1e18)
    GROUP BY ALL
),
cohort_hour AS (
    SELECT start_time::DATE AS day, hour(start_time)::INT AS hour, count(*) AS hour_sessions FROM cohort GROUP BY ALL
),
cohort_category AS (
    SELECT categoryid, sum(clicked)::BIGINT AS clickCount, sum(ordered)::BIGINT AS orderCount,
        sum(paid)::BIGINT AS payCount
    FROM category_entry SEMI JOIN cohort USING (session_id)
    WHERE date > DATE '2019-12-01' AND date < DATE '2019-12-31'
    GROUP BY categoryid
),
leading_category AS (
    SELECT * FROM cohort_category ORDER BY clickCount DESC, orderCount DESC, payCount DESC, categoryid LIMIT 10
),
leading_category_session AS (
    SELECT click_category_id AS categoryid, session_id, count(*) AS clickCount,
        row_number() OVER (PARTITION BY click_category_id ORDER BY count(*) DESC, session_id) AS orderRn
    FROM session_action SEMI JOIN cohort USING (session_id)
    WHERE click_category_id IN (SELECT categoryid FROM leading_category)
    GROUP BY click_category_id, session_id
),
report_action AS (
    SELECT * FROM actions WHERE date BETWEEN DATE '2019-12-01' AND DATE '2019-12-31'
),
report_move AS (
    SELECT session_id, action_time, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM report_action
),
checkout_conversion AS (
    SELECT step::INT AS step, step || '_' || (step + 1) AS pageSplit, count(from_page) AS transitions,
        count(from_page) / nullif(coalesce(
            lag(count(from_page)) OVER (ORDER BY step), (SELECT count(*) FROM report_action WHERE page_id = 1)
        ), 0) AS ratio
    FROM range(1, 7) path(step) LEFT JOIN report_move ON from_page = step AND to_page = step + 1
    GROUP BY path.step
),
tiered_city AS (
    SELECT *,
        CASE
            WHEN area IN ('华北', '华东') THEN 'A_level'
            WHEN area IN ('华中', '华南') THEN 'B_level'
            WHEN area IN ('西南', '西北') THEN 'C_level'
            ELSE 'D_level'
        END AS area_level,
        city_id || ':' || city_name AS city_label
    FROM city_info
),
sold_product AS (
    SELECT product_id AS pid, product_name,
        CASE WHEN status = '0' THEN 'Self' WHEN status IS NOT NULL THEN 'Third Party' END AS product_status
    FROM (SELECT *, if(json_valid(extend_info), extend_info, NULL) ->> '$.product_status' AS status FROM product_info)
),
located_click AS (
    SELECT click_product_id AS pid, tiered_city.*
    FROM report_action JOIN tiered_city USING (city_id)
    WHERE click_product_id IS NOT NULL
),
area_product AS (
    SELECT area, pid, area_level, string_agg(DISTINCT city_label, ',' ORDER BY city_label) AS city_info,
        count(*) AS click_count
    FROM located_click
    GROUP BY ALL
),
area_leader AS (
    SELECT area, area_level, city_info, pid, product_name, product_status, click_count,
        row_number() OVER (PARTITION BY area ORDER BY click_count DESC, pid)::INT AS rn
    FROM area_product JOIN sold_product USING (pid)
    QUALIFY rn <= 3
),

-- The stored requests.
task_value AS (
    SELECT taskid, json_type(params) AS kind,
        nullif(params ->> '$.startDate', '') AS first_text, nullif(params ->> '$.endDate', '') AS last_text,
        nullif(params ->> '$.startAge', '') AS min_age, nullif(params ->> '$.endAge', '') AS max_age,
        nullif(params ->> '$.professionals', '') AS professionals, nullif(params ->> '$.cities', '') AS cities,
        nullif(params ->> '$.sex', '') AS wanted_sex, nullif(params ->> '$.keywords', '') AS keywords,
        nullif(params ->> '$.categoryIds', '') AS category_ids, nullif(params ->> '$.targetPageFlow', '') AS path,
        try_cast(first_text AS DATE) AS first_day, try_cast(last_text AS DATE) AS last_day
    FROM (SELECT taskid, if(json_valid(task_params), task_params, NULL) AS params FROM analysis_task)
),
task AS (
    SELECT *,
        CASE
            WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (regexp_full_match(first_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND first_text > '0001'
                AND regexp_full_match(last_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND first_day <= last_day
            ) IS NOT TRUE THEN 'bad_dates'
            WHEN NOT regexp_full_match(min_age, '[0-9]{1,9}') OR NOT regexp_full_match(max_age, '[0-9]{1,9}')
                THEN 'bad_age'
            WHEN NOT regexp_full_match(category_ids, '[0-9]{1,18}(,[0-9]{1,18})*')
                OR NOT regexp_full_match(path, '[0-9]{1,18}(,[0-9]{1,18})*') THEN 'bad_ids'
            ELSE 'ok'
        END AS status
    FROM task_value
),
task_cohort AS (
    SELECT taskid, first_day, last_day, session_id, visit_length, step_length
    FROM (
        SELECT taskid, session_id, min(user_id) AS user_id, count(*) AS step_length,
            date_diff('second', min(action_time), max(action_time)) AS visit_length,
            bool_or(list_contains(string_split(keywords, ','), search_keyword)) AS searched,
            bool_or(list_contains(try_cast(string_split(category_ids, ',') AS BIGINT[]), click_category_id)) AS clicked
        FROM task JOIN actions ON date > first_day AND date < last_day
        WHERE status = 'ok'
        GROUP BY ALL
    ) JOIN task USING (taskid) JOIN user_info USING (user_id)
    WHERE (min_age IS NULL OR max_age IS NULL OR age BETWEEN try_cast(min_age AS INT) AND try_cast(max_age AS INT))
        AND (professionals IS NULL OR list_contains(string_split(professionals, ','), professional))
        AND (cities IS NULL OR list_contains(string_split(cities, ','), city))
        AND (wanted_sex IS NULL OR wanted_sex = sex)
        AND (keywords IS NULL OR searched)
        AND (category_ids IS NULL OR clicked)
),
-- The visit shares of every valid request and, under a null task id, of the default one.
visit_share AS (
    SELECT taskid, measure || '_' || bucket || '_ratio' AS name, count(session_id) AS session_count,
        coalesce((
            200 * count(*) FILTER (
                if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND coalesce(high, 1e18)
            ) + count(session_id)
        ) // nullif(2 * count(session_id), 0), 0) / 100 AS share
    FROM length_bucket, (
        SELECT taskid, session_id, visit_length, step_length FROM task_cohort
        UNION ALL BY NAME SELECT session_id, visit_length, step_length FROM cohort
        UNION ALL BY NAME SELECT taskid FROM task WHERE status = 'ok'
        UNION ALL BY NAME SELECT NULL AS taskid
    )
    GROUP BY ALL
),
visit_share_row AS (
    PIVOT visit_share
    ON name IN (
        'visit_length_1s_3s_ratio', 'visit_length_4s_6s_ratio', 'visit_length_7s_9s_ratio',
        'visit_length_10s_30s_ratio', 'visit_length_30s_60s_ratio', 'visit_length_1m_3m_ratio',
        'visit_length_3m_10m_ratio', 'visit_length_10m_30m_ratio', 'visit_length_30m_ratio',
        'step_length_1_3_ratio', 'step_length_4_6_ratio', 'step_length_7_9_ratio',
        'step_length_10_30_ratio', 'step_length_30_60_ratio', 'step_length_60_ratio'
    )
    USING first(share)
    GROUP BY taskid, session_count
),

-- The ad log and the ban rule.
checked_record AS (
    SELECT record_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, log_line,
        string_split(log_line, ' ') AS fields,
        CASE
            WHEN coalesce(log_line, '') = '' THEN 'empty'
            WHEN len(fields) != 5 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time'
            WHEN fields[2] = '' OR fields[3] = '' THEN 'empty_place'
            WHEN NOT regexp_full_match(fields[4], '[0-9]{1,18}') THEN 'bad_user'
            WHEN NOT regexp_full_match(fields[5], '[0-9]{1,18}') THEN 'bad_ad'
        END AS reason
    FROM ad_click_log
),
clicks AS (
    SELECT record_id, arrived_at, log_line, epoch_ms(if(reason IS NULL, fields[1], NULL)::BIGINT) AS ts,
        fields[2] AS province, fields[3] AS city,
        try_cast(fields[4] AS BIGINT) AS userid, try_cast(fields[5] AS BIGINT) AS adid,
        strftime(ts, '%Y%m%d') AS date, time_bucket(INTERVAL 5 SECOND, arrived_at) AS slot,
        arrived_at < TIMESTAMP '2019-12-12 12:00:00' AS before_cut
    FROM checked_record
    WHERE reason IS NULL
),
counted_click AS (
    SELECT clicks.*, coalesce(clickcount, 0) + count(*) OVER (PARTITION BY date, userid, adid ORDER BY slot) AS total
    FROM clicks LEFT JOIN prior_user_click_count USING (date, userid, adid)
    WHERE userid NOT IN (SELECT userid FROM prior_blacklist)
),
blacklist AS (
    SELECT userid, min(slot) AS banned_at FROM counted_click WHERE total > 100 GROUP BY userid
    UNION SELECT userid, NULL FROM prior_blacklist
),
accepted AS (
    SELECT * FROM counted_click LEFT JOIN blacklist USING (userid) WHERE banned_at IS NULL OR slot <= banned_at
),
user_total AS (
    SELECT date, userid, adid, sum(clickcount)::BIGINT AS clickCount
    FROM (
        SELECT date, userid, adid, clickcount FROM prior_user_click_count
        UNION ALL SELECT date, userid, adid, 1 FROM accepted
    )
    GROUP BY ALL
),
city_total AS (
    SELECT date, province, city, adid, count(*) AS clickCount FROM accepted GROUP BY ALL
),
province_leader AS (
    SELECT date, province, adid, count(*) AS clickCount
    FROM accepted
    GROUP BY date, province, adid
    QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY count(*) DESC, adid) <= 3
),
minute_total AS (
    SELECT date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute, adid, count(*) AS clickCount
    FROM accepted
    GROUP BY ALL
)
