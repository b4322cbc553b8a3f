WITH openings AS (
    SELECT *
    FROM (
        SELECT *, (channel_name, channel_type, commission_rate, monthly_fixed_cost, customer_acquisition_cost) AS terms
        FROM channel_sightings
    )
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY channel_id ORDER BY order_date)
)
SELECT md5(channel_id || '#' || order_date) AS channel_key, * EXCLUDE (order_date, terms), order_date AS from_date,
    lead(order_date) OVER (PARTITION BY channel_id ORDER BY order_date) - 1 AS to_date
FROM openings
