SELECT 20250124 AS date_key, 'Fri' AS day_name, channel_id, channel_name, category, count(*) AS lines,
    coalesce(sum(net), 0) AS amount, coalesce(sum(cost), 0) AS cost_amount, coalesce(sum(profit), 0) AS profit_amount
FROM sold_lines
WHERE order_date = DATE '2025-01-24'
GROUP BY channel_id, channel_name, category
