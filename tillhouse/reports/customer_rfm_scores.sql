WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders, coalesce(sum(final_amount), 0) AS spend
    FROM dated_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
