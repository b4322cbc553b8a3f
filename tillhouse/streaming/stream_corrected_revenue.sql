SELECT order_date, store_id, count(*) AS order_count, coalesce(sum(final_amount), 0) AS revenue
FROM corrected_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
