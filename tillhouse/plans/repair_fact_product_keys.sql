WITH listings AS (
    SELECT * FROM product_changes
    WHERE op <> 'D'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, item_id AS order_item_id, order_date, coalesce(l.product_id, '0') AS source_product_id,
    coalesce(p.product_id, '0') AS product_id, if(p.product_id IS NULL, 'UNKNOWN', p.name) AS product_name
FROM sold_lines l
LEFT JOIN listings p ON p.product_id = l.product_id
WHERE listed_product_id IS NULL
