SELECT coalesce(c.customer_id, o.customer_id) AS customer_id, if(c.customer_id IS NULL, 'UNKNOWN', segment) AS segment,
    coalesce(any_value(lifetime_value), 0) + coalesce(sum(final_amount), 0) AS lifetime_value,
    coalesce(any_value(total_orders), 0) + count(order_id) AS total_orders,
    max(order_date) AS last_order_date, c.customer_id IS NULL AS is_stub
FROM retail_customers c
FULL JOIN (FROM unique_orders WHERE customer_id IS NOT NULL) o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, o.customer_id, c.segment
