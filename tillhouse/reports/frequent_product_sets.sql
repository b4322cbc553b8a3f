WITH RECURSIVE members AS (
    SELECT *
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 25
),
contained(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT c.order_id, list_append(product_ids, product_id)
    FROM contained c
    JOIN members m ON m.order_id = c.order_id AND product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 25
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets
FROM contained
WHERE len(product_ids) > 1
GROUP BY product_ids
