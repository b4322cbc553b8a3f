SELECT item_id, i.order_id, i.product_id, quantity, unit_price, discount, order_date, channel_name, name AS product_name
FROM unique_items i
LEFT JOIN unique_orders o ON o.order_id = i.order_id
LEFT JOIN channels ON channel_id = channel
LEFT JOIN products p ON p.product_id = i.product_id
