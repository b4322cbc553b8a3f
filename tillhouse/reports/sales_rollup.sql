SELECT period, channel_type, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
    coalesce(sum(net), 0) AS amount, coalesce(sum(cost), 0) AS cost_amount, coalesce(sum(profit), 0) AS profit_amount
FROM (
    SELECT *, strftime(order_date, '%Y') AS year,
        unnest([strftime(order_date, '%Y-%m'), year || '-Q' || quarter(order_date), year, 'all']) AS period
    FROM sold_lines
)
GROUP BY period, CUBE (channel_type, category)
