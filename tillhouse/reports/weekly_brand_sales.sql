SELECT date_trunc('week', order_date)::DATE AS week_start, week(order_date)::INT AS week_of_year, brand,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0) AS amount,
    coalesce(sum(net) FILTER (isodow(order_date) > 5), 0) AS weekend_amount, coalesce(sum(profit), 0) AS profit_amount,
    sum(profit)::DOUBLE / nullif(sum(net), 0)::DOUBLE AS margin
FROM sold_lines
GROUP BY ALL
