WITH profile AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (UNPIVOT (
        SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*))} FROM user_visit_action
    ) ON *)
    UNION ALL
    SELECT 'user_info', *
    FROM (UNPIVOT (
        SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*))} FROM user_info
    ) ON *)
    UNION ALL
    SELECT 'product_info', *
    FROM (UNPIVOT (
        SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*))} FROM product_info
    ) ON *)
)
SELECT profile.table_name, name AS column_name, ordinal_position::INT AS ordinal,
    MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'bigint'}[value.type] AS data_type,
    value.rows AS row_count, value.rows - value.filled AS null_count
FROM profile JOIN information_schema.columns known ON known.table_name = profile.table_name AND column_name = name
