WITH cells AS (
    SELECT 'retail_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'channels', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM channels) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('retail_orders', 'order_items', 'products', 'channels')
)
SELECT d.table_name, d.column_name, count(c.table_name) AS row_count, count(c.table_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_count,
    if(is_text, count(*) FILTER (cell <> trim(cell, ' ')), NULL) AS padded_count,
    if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM declared d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, is_text
