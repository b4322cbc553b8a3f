WITH costs AS (
    SELECT order_date, channel_id, count(*) AS order_count, sum(final_amount)::DECIMAL(18, 2) AS gross_revenue,
        round(sum(final_amount) * commission_rate, 2)::DECIMAL(18, 2) AS commission_cost,
        (count(*) * avg_acquisition_cost)::DECIMAL(18, 2) AS cac_cost,
        round((monthly_fixed_cost * 1000)::BIGINT // day(last_day(order_date)) * 0.001, 2)::DECIMAL(18, 2)
            AS fixed_cost_alloc
    FROM dated_orders
    GROUP BY order_date, channel_id, commission_rate, avg_acquisition_cost, monthly_fixed_cost
)
SELECT *, (commission_cost + cac_cost + fixed_cost_alloc)::DECIMAL(18, 2) AS total_cost,
    (gross_revenue - total_cost)::DECIMAL(18, 2) AS net_revenue
FROM costs
