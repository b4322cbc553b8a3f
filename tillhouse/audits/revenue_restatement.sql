SELECT order_date, coalesce(channel_id, 0) AS channel_id,
    count(*) FILTER (NOT corrected) AS orders_before, count(*) FILTER (corrected) AS orders_after,
    coalesce(sum(final_amount) FILTER (NOT corrected), 0) AS revenue_before,
    coalesce(sum(final_amount) FILTER (corrected), 0) AS revenue_after, revenue_after - revenue_before AS revenue_change
FROM (
    SELECT order_date, channel, final_amount, false AS corrected FROM unique_orders
    UNION ALL
    SELECT order_date, channel, final_amount, true FROM corrected_orders
)
LEFT JOIN channel_snapshots ON channel_id = channel AND snapshot_date = order_date
WHERE order_date IS NOT NULL
GROUP BY 1, 2
HAVING orders_before <> orders_after OR revenue_change <> 0
