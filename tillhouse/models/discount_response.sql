WITH fits AS (
    SELECT coalesce(category, 'UNKNOWN') AS category, count(*) AS lines,
        min(x) < max(x) AND min(quantity) < max(quantity) AS both_vary,
        covar_pop(x, quantity) / nullif(var_pop(x), 0) AS b, avg(quantity) - b * avg(x) AS a,
        b * b * var_pop(x) / nullif(var_pop(quantity), 0) AS explained
    FROM (
        SELECT *, (coalesce(discount, 0) * 100)::BIGINT / nullif((quantity * unit_price * 100)::BIGINT, 0) AS x
        FROM unique_items
        JOIN products USING (product_id)
        WHERE quantity > 0 AND unit_price > 0
    )
    WHERE x BETWEEN 0 AND 1
    GROUP BY 1
)
SELECT category, lines, if(both_vary, a, NULL) AS intercept, if(both_vary, b, NULL) AS slope,
    if(both_vary, explained, NULL) AS r_squared
FROM fits
