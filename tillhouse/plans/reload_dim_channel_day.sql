WITH eve AS (SELECT * EXCLUDE (order_date) FROM channel_sightings WHERE order_date = DATE '2025-01-23'),
today AS (SELECT * EXCLUDE (order_date) FROM channel_sightings WHERE order_date = DATE '2025-01-24'),
corrected AS (
    SELECT DISTINCT coalesce(channel_id, 0), coalesce(channel_name, 'UNKNOWN'), coalesce(type, 'UNKNOWN'),
        coalesce(commission_rate, 0)::DECIMAL(6, 4), coalesce(monthly_fixed_cost, 0), coalesce(avg_acquisition_cost, 0)
    FROM retail_orders
    LEFT JOIN channels ON channel_id = channel
    WHERE order_date = DATE '2025-01-24'
),
unbroken AS (FROM eve INTERSECT FROM today INTERSECT FROM corrected),
versions AS (
    SELECT *, DATE '2025-01-23' AS from_date, NULL::DATE AS to_date FROM unbroken
    UNION ALL
    SELECT *, DATE '2025-01-23', DATE '2025-01-23' FROM (FROM eve EXCEPT FROM unbroken)
    UNION ALL
    SELECT *, DATE '2025-01-24', NULL FROM (FROM corrected EXCEPT FROM unbroken)
)
SELECT md5(channel_id || '#' || from_date) AS channel_key, * FROM versions
