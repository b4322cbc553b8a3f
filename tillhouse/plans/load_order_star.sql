SELECT order_id, order_date, strftime(order_date, '%Y%m%d')::INT AS date_key,
    coalesce(md5(c.customer_id), 'unknown') AS customer_key, coalesce(md5(s.store_id), 'unknown') AS store_key,
    coalesce(md5(e.employee_id), 'unknown') AS employee_key,
    coalesce(c.customer_id, '0') AS customer_id, if(c.customer_id IS NULL, 'UNKNOWN', segment) AS segment,
    coalesce(s.store_id, '0') AS store_id, if(s.store_id IS NULL, 'UNKNOWN', region) AS region,
    coalesce(e.employee_id, '0') AS employee_id, if(e.employee_id IS NULL, 'UNKNOWN', team_id) AS team_id,
    status, total_amount, discount_amount, final_amount
FROM dated_orders o
LEFT JOIN retail_customers c ON c.customer_id = o.customer_id
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN employees e ON e.employee_id = o.employee_id
