SELECT taskid, status, first_day AS start_date, last_day AS end_date,
    coalesce(len(string_split(path, ',')), 0)::INT AS path_pages,
    list_count([min_age || max_age, professionals, cities, wanted_sex, keywords, category_ids])::INT AS active_filters
FROM task WHERE status = 'ok'
UNION ALL BY NAME
SELECT taskid, status FROM task WHERE status != 'ok'
