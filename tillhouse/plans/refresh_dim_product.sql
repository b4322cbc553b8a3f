WITH edited AS (
    SELECT * FROM (FROM products UNION ALL BY NAME FROM product_changes)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT e.product_id, md5(e.product_id) AS product_key, md5(p.product_id) AS previous_key, e.name AS product_name,
    e.category, e.brand, e.cost_price, e.selling_price,
    (p.product_id IS NULL)::INT AS is_new, changed_at::DATE AS update_date
FROM edited e
LEFT JOIN products p ON p.product_id = e.product_id
WHERE op IS DISTINCT FROM 'D'
