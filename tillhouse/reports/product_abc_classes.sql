WITH sales AS (SELECT product_id, sum(net) AS amount FROM sold_lines WHERE product_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS so_far, sum(amount) OVER () AS total
    FROM sales
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN so_far - amount < 0.8 * total THEN 'A' WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
