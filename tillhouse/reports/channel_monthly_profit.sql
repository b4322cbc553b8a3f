WITH entries AS (
    SELECT order_date, channel_id, sum(final_amount) AS earned,
        round(sum(final_amount * commission_rate::DECIMAL(20, 4)), 2) AS commission,
        sum(customer_acquisition_cost) AS acquisition
    FROM dated_orders
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT order_date, channel_id, cost AS goods FROM sold_lines
    UNION ALL BY NAME
    SELECT snapshot_date AS order_date, channel_id,
        round((monthly_fixed_cost * 1000)::BIGINT // day(last_day(snapshot_date)) * 0.001, 2) AS fixed
    FROM channel_snapshots
)
SELECT date_trunc('month', order_date)::DATE AS month_start, channel_id, coalesce(sum(earned), 0) AS revenue,
    coalesce(sum(goods), 0) AS goods_cost, coalesce(sum(commission), 0) AS commission_cost,
    coalesce(sum(acquisition), 0) AS cac_cost, coalesce(sum(fixed), 0) AS fixed_cost,
    revenue - goods_cost - commission_cost - cac_cost - fixed_cost AS profit
FROM entries
GROUP BY month_start, channel_id
