WITH missing(link, missing_id, recorded_at) AS (
    SELECT 'order', order_id, recorded_at FROM unique_items ANTI JOIN retail_orders USING (order_id)
    UNION ALL
    SELECT 'product', product_id, recorded_at FROM unique_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'channel', channel::VARCHAR, recorded_at FROM unique_orders ANTI JOIN channels ON channel_id = channel
    UNION ALL
    SELECT 'customer', customer_id, recorded_at FROM unique_orders ANTI JOIN retail_customers USING (customer_id)
    UNION ALL
    SELECT 'store', store_id, recorded_at FROM unique_orders ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'employee', employee_id, recorded_at FROM unique_orders ANTI JOIN employees USING (employee_id)
)
SELECT link, missing_id, count(*) AS row_count,
    min(recorded_at)::DATE AS first_seen, max(recorded_at)::DATE AS last_seen
FROM missing
WHERE missing_id IS NOT NULL
GROUP BY ALL
