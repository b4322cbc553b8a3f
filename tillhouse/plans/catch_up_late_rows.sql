SELECT order_date,
    count(*) FILTER (in_time) AS lines_before, coalesce(sum(net) FILTER (in_time), 0) AS amount_before,
    count(*) AS lines_after, coalesce(sum(net), 0) AS amount_after, NOT bool_and(in_time) AS replaced
FROM (SELECT *, greatest(recorded_at, order_recorded_at) < TIMESTAMP '2025-01-25' AS in_time FROM sold_lines)
GROUP BY order_date
