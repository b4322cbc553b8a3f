SELECT order_id, item_id AS order_item_id, order_date, strftime(order_date, '%Y%m%d')::INT AS date_key,
    channel_id, channel_from_date, listed_product_id AS product_id,
    net::DECIMAL(18, 2) AS amount, cost::DECIMAL(18, 2) AS cost_amount, profit::DECIMAL(18, 2) AS profit_amount
FROM versioned_lines
