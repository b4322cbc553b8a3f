SELECT order_date, count(DISTINCT channel_id) AS channel_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT order_item_id) AS item_count,
    count(DISTINCT product_id) FILTER (order_date = first_sold) AS new_products
FROM (SELECT *, min(order_date) OVER (PARTITION BY product_id) AS first_sold FROM staged_sales)
GROUP BY order_date
