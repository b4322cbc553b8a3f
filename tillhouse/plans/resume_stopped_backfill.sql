SELECT order_date, channel_id, channel_from_date, count(*) AS lines, coalesce(sum(net), 0) AS amount
FROM versioned_lines
GROUP BY ALL
