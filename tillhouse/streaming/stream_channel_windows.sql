SELECT time_bucket(INTERVAL 15 MINUTE, recorded_at) - to_minutes(back) AS window_start,
    coalesce(channel_id, 0) AS channel_id, count(*) AS order_count, coalesce(sum(final_amount), 0) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM unique_orders)
LEFT JOIN channels ON channel_id = channel
GROUP BY ALL
