SELECT o.order_id, order_date, final_amount, count(item_id) AS line_count,
    count(item_id) - count(net) AS unpriced_lines,
    coalesce(sum(net), 0) AS line_amount, final_amount - line_amount AS gap
FROM unique_orders o
LEFT JOIN priced_items i ON i.order_id = o.order_id
GROUP BY o.order_id, order_date, final_amount
HAVING gap IS DISTINCT FROM 0
