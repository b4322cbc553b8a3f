SELECT order_date, 20250124 AS date_key, md5(channel_id || '#' || order_date) AS channel_key,
    md5(listed_product_id) AS product_key, order_id, item_id AS order_item_id, quantity AS qty, unit_price,
    coalesce(discount, 0) AS discount, net::DECIMAL(18, 2) AS amount, cost::DECIMAL(18, 2) AS cost_amount,
    profit::DECIMAL(18, 2) AS profit_amount, channel_id, listed_product_id AS product_id
FROM sold_lines
WHERE order_date = DATE '2025-01-24'
