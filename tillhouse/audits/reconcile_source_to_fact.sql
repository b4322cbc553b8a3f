WITH sides AS (
    SELECT *, count(*) OVER (PARTITION BY order_date, item_id) = 1 AS alone
    FROM (
        SELECT order_date, item_id, net, true AS in_fact FROM sold_lines
        UNION ALL
        SELECT order_date, item_id, net, false FROM priced_items JOIN corrected_orders USING (order_id)
    )
    WHERE order_date IS NOT NULL
)
SELECT order_date, count(*) FILTER (in_fact) AS fact_lines, count(*) FILTER (NOT in_fact) AS source_lines,
    coalesce(sum(net) FILTER (in_fact), 0) AS fact_amount, coalesce(sum(net) FILTER (NOT in_fact), 0) AS source_amount,
    count(*) FILTER (alone AND NOT in_fact) AS missing_lines, count(*) FILTER (alone AND in_fact) AS surplus_lines
FROM sides
GROUP BY order_date
