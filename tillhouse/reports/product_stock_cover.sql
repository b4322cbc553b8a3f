SELECT p.product_id, supplier, stock,
    coalesce(sum(quantity) FILTER (order_date BETWEEN DATE '2025-06-03' AND DATE '2025-06-30'), 0)::BIGINT AS units_28d,
    CASE WHEN units_28d > 0 AND stock IS NOT NULL THEN 28 * greatest(stock, 0)::DOUBLE / units_28d END AS days_of_cover,
    max(order_date) FILTER (quantity > 0 AND order_date <= DATE '2025-06-30') AS last_sold
FROM products p
LEFT JOIN sold_lines l ON l.product_id = p.product_id
GROUP BY p.product_id, supplier, stock
