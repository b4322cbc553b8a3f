SELECT channel_id, (row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, product_id))::INT AS place,
    product_id, count(*) AS lines, (sum(count(*)) OVER (PARTITION BY channel_id))::BIGINT AS total_lines
FROM sold_lines
WHERE product_id IS NOT NULL
GROUP BY channel_id, product_id
QUALIFY place <= 20
