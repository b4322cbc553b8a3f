WITH calendar AS (
    SELECT channel_id, unnest(generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS full_date
    FROM channels
)
SELECT channel_id, full_date,
    coalesce(sum(r.revenue) FILTER (order_date = full_date), 0) AS revenue,
    coalesce(sum(r.revenue) FILTER (order_date > full_date - 7), 0) AS revenue_7d,
    coalesce(sum(r.revenue) FILTER (order_date > full_date - 28), 0) AS revenue_28d,
    coalesce(sum(r.revenue) FILTER (order_date >= date_trunc('month', full_date)), 0) AS month_to_date,
    coalesce(sum(r.revenue) FILTER (order_date >= date_trunc('year', full_date)), 0) AS year_to_date
FROM calendar
LEFT JOIN channel_revenue r ON channel = channel_id AND order_date <= full_date
WHERE full_date <= (SELECT max(order_date) FROM retail_orders)
GROUP BY ALL
