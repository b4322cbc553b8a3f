WITH moves AS (
    SELECT customer_id, lag(channel_id) OVER in_sequence AS from_channel, channel_id AS to_channel,
        order_date - lag(order_date) OVER in_sequence AS days
    FROM dated_orders
    WHERE customer_id IS NOT NULL
    WINDOW in_sequence AS (PARTITION BY customer_id ORDER BY order_date, recorded_at, order_id)
)
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS customers, avg(days) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS move_share
FROM moves
WHERE from_channel IS NOT NULL
GROUP BY from_channel, to_channel
