WITH dates AS (
    SELECT order_id, count(*) AS date_count, min(order_date) AS first_date, max(order_date) AS last_date
    FROM (
        SELECT order_id, order_date FROM retail_orders
        UNION
        SELECT order_id, order_date FROM order_changes WHERE op <> 'D'
    )
    WHERE order_date IS NOT NULL
    GROUP BY order_id
),
copies AS (
    SELECT order_id, item_id AS order_item_id, count(*) AS item_copies,
        (SELECT count(*) FROM retail_orders o WHERE o.order_id = i.order_id) AS order_copies
    FROM order_items i
    GROUP BY order_id, item_id
)
SELECT * FROM copies JOIN dates USING (order_id) WHERE item_copies > 1 OR order_copies > 1 OR date_count > 1
