SELECT 'sales_tx' AS table_name, order_date, count(*) AS row_count, coalesce(sum(subtotal), 0) AS amount
FROM staged_sales
WHERE order_date IN (DATE '2025-01-22', DATE '2025-01-24')
GROUP BY order_date
UNION ALL
SELECT 'channel_perf', order_date, count(*), sum(revenue)
FROM staged_channels
WHERE order_date IN (DATE '2025-01-23', DATE '2025-01-24')
GROUP BY order_date
