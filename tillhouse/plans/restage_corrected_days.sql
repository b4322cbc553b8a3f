WITH touched AS (
    SELECT order_date FROM retail_orders WHERE order_id IN (SELECT order_id FROM order_changes)
    UNION
    SELECT order_date FROM corrected_orders WHERE change_id IS NOT NULL
)
SELECT o.order_id, item_id AS order_item_id, o.order_date, coalesce(s.channel_id, 0) AS channel_id, status,
    net::DECIMAL(18, 2) AS subtotal, t.order_date IS NOT NULL AS restaged
FROM corrected_orders o
JOIN priced_items i ON i.order_id = o.order_id
LEFT JOIN channel_snapshots s ON s.channel_id = o.channel AND s.snapshot_date = o.order_date
LEFT JOIN touched t ON t.order_date = o.order_date
WHERE o.order_date IS NOT NULL
