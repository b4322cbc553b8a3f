WITH states AS (
    SELECT *, changed_at::DATE AS from_date,
        (op IS DISTINCT FROM 'D', name, category, brand, cost_price, selling_price) AS state
    FROM (FROM products UNION ALL BY NAME FROM product_changes)
    QUALIFY row_number() OVER (PARTITION BY product_id, from_date ORDER BY changed_at DESC, change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY from_date NULLS FIRST)
),
runs AS (
    SELECT *, lead(from_date) OVER (PARTITION BY product_id ORDER BY from_date NULLS FIRST) - 1 AS to_date FROM turns
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY from_date NULLS FIRST))::INT AS version,
    name AS product_name, category, brand, cost_price, selling_price, from_date, to_date
FROM runs
WHERE op IS DISTINCT FROM 'D'
