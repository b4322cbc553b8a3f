SELECT e.employee_id, month_start, e.store_id, count(*) AS orders, coalesce(sum(final_amount), 0) AS revenue,
    round(revenue * coalesce(e.commission_rate, 0), 2) AS commission, coalesce(base_salary, 0) + commission AS pay,
    (rank() OVER (PARTITION BY e.store_id, month_start ORDER BY revenue DESC))::INT AS store_rank
FROM dated_orders o
JOIN employees e ON e.employee_id = o.employee_id
WHERE lower(trim(status, ' ')) = 'fulfilled'
GROUP BY e.employee_id, month_start, e.store_id, e.commission_rate, base_salary
