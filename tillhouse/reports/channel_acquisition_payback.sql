WITH firsts AS (
    SELECT * FROM dated_orders
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, recorded_at, order_id) = 1
)
SELECT f.channel_id, f.month_start AS cohort_month, count(DISTINCT f.customer_id) AS customers,
    sum(f.customer_acquisition_cost) FILTER (o.order_id = f.order_id) AS acquisition_cost,
    coalesce(sum(o.final_amount) FILTER (o.order_date < f.order_date + 30), 0) AS revenue_30d,
    coalesce(sum(o.final_amount) FILTER (o.order_date < f.order_date + 90), 0) AS revenue_90d,
    coalesce(sum(o.final_amount), 0) AS revenue_total,
    CASE WHEN acquisition_cost > 0 THEN revenue_90d::DOUBLE / acquisition_cost::DOUBLE END AS payback_90d
FROM firsts f
JOIN dated_orders o ON o.customer_id = f.customer_id
GROUP BY f.channel_id, f.month_start
