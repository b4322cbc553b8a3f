SELECT t.target_id, t.target_level, count(order_id) AS actual_orders, coalesce(sum(final_amount), 0) AS actual_revenue,
    CASE WHEN target_revenue > 0 THEN actual_revenue::DOUBLE / target_revenue::DOUBLE END AS revenue_attainment,
    CASE WHEN t.target_orders > 0 THEN actual_orders / t.target_orders END AS order_attainment
FROM monthly_targets t
LEFT JOIN target_orders o ON o.target_id = t.target_id
GROUP BY t.target_id, t.target_level, target_revenue, t.target_orders
