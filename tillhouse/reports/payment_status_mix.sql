SELECT month_start, payment_method, count(*) AS orders,
    coalesce(sum(final_amount) FILTER (status = 'fulfilled'), 0) AS fulfilled,
    coalesce(sum(final_amount) FILTER (status = 'pending'), 0) AS pending,
    coalesce(sum(final_amount) FILTER (status = 'cancelled'), 0) AS cancelled,
    coalesce(sum(final_amount) FILTER (status = 'returned'), 0) AS returned,
    coalesce(sum(final_amount), 0) - fulfilled - pending - cancelled - returned AS other_status,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS order_share
FROM (
    SELECT month_start, final_amount, lower(trim(status, ' ')) AS status,
        coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'UNKNOWN') AS payment_method
    FROM dated_orders
)
GROUP BY month_start, payment_method
