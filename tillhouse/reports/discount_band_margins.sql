SELECT category,
    CASE
        WHEN coalesce(l.discount, 0) <= 0 THEN 'none'
        WHEN l.discount * 10 <= quantity * unit_price THEN 'light'
        WHEN l.discount * 4 <= quantity * unit_price THEN 'medium'
        ELSE 'deep'
    END AS band,
    count(*) AS lines, count(*) FILTER (profit < 0) AS loss_lines, coalesce(sum(l.discount), 0) AS discount,
    sum(net) AS amount, sum(profit) AS profit_amount
FROM sold_lines l
WHERE quantity > 0 AND unit_price > 0
GROUP BY ALL
