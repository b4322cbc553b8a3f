SELECT order_date, channel, count(*) AS order_count, count(*) FILTER (lines = 0) AS empty_orders,
    sum(lines)::BIGINT AS item_count, sum(lines) / count(*) AS items_per_order,
    coalesce(sum(final_amount), 0) AS revenue
FROM (SELECT *, (SELECT count(*) FROM unique_items i WHERE i.order_id = o.order_id) AS lines FROM dated_orders o)
GROUP BY ALL
