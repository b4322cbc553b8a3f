SELECT item_id, i.order_id, o.order_id IS NOT NULL AS matched, order_date, channel
FROM unique_items i
LEFT JOIN unique_orders o ON o.order_id = i.order_id
    AND i.recorded_at BETWEEN o.recorded_at - INTERVAL 1 HOUR AND o.recorded_at + INTERVAL 24 HOUR
