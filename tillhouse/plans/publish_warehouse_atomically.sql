SELECT reader, order_date, l.channel_id, l.channel_name,
    greatest(first_day, DATE '2025-01-23') AS channel_from_date,
    CASE WHEN last_day < published THEN last_day END AS channel_to_date, count(*) AS lines,
    coalesce(sum(net), 0) AS amount, coalesce(sum(cost), 0) AS cost_amount, coalesce(sum(profit), 0) AS profit_amount
FROM sold_lines l
JOIN channel_runs r ON r.channel_id = l.channel_id AND order_date BETWEEN first_day AND last_day
JOIN (VALUES ('before', DATE '2025-01-23'), ('after', DATE '2025-01-24')) readers(reader, published)
    ON order_date BETWEEN DATE '2025-01-23' AND published
GROUP BY ALL
