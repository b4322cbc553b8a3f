SELECT md5(channel_id || '#' || first_day) AS channel_key, * EXCLUDE (run, first_day, last_day),
    1 AS is_active, 1 AS is_digital,
    first_day AS from_date, nullif(last_day, (SELECT max(order_date) FROM retail_orders)) AS to_date
FROM channel_runs
