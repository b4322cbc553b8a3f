WITH checked AS (
    SELECT item_id, i.order_id, [rule FOR rule IN [
        CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN order_date IS NULL THEN 'no_date' END,
        CASE WHEN quantity IS NULL THEN 'no_quantity' WHEN quantity < 0 THEN 'negative_quantity' END,
        CASE WHEN unit_price IS NULL THEN 'no_price' END,
        CASE WHEN p.product_id IS NULL THEN 'no_product' END
    ] IF rule IS NOT NULL] AS broken
    FROM unique_items i
    LEFT JOIN unique_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT item_id, order_id, broken[1] AS reason, len(broken)::INT AS broken_rules FROM checked WHERE len(broken) > 0
