WITH eve AS (SELECT * EXCLUDE (order_date) FROM channel_sightings WHERE order_date = DATE '2025-01-23'),
today AS (SELECT * EXCLUDE (order_date) FROM channel_sightings WHERE order_date = DATE '2025-01-24'),
versions AS (
    SELECT *, DATE '2025-01-23' AS from_date, NULL::DATE AS to_date FROM (FROM eve INTERSECT FROM today)
    UNION ALL
    SELECT *, DATE '2025-01-23', DATE '2025-01-23' FROM (FROM eve EXCEPT FROM today)
    UNION ALL
    SELECT *, DATE '2025-01-24', NULL FROM (FROM today EXCEPT FROM eve)
)
SELECT md5(channel_id || '#' || from_date) AS channel_key, * EXCLUDE (from_date, to_date),
    1 AS is_active, 1 AS is_digital, from_date, to_date
FROM versions
