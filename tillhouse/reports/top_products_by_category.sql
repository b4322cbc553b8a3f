SELECT month_start, category,
    (row_number() OVER (PARTITION BY month_start, category ORDER BY coalesce(sum(profit), 0) DESC, product_id))::INT
        AS place,
    product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0) AS amount,
    coalesce(sum(profit), 0) AS profit_amount
FROM sold_lines
WHERE listed_product_id IS NOT NULL
GROUP BY month_start, category, product_id
QUALIFY place <= 10
