SELECT strftime(order_date, '%Y%m')::INT AS order_month, count(DISTINCT order_date) AS days,
    count(DISTINCT order_id) AS orders, count(*) AS lines,
    coalesce(sum(net), 0) AS amount, coalesce(sum(cost), 0) AS cost_amount, coalesce(sum(profit), 0) AS profit_amount
FROM sold_lines
GROUP BY ALL
