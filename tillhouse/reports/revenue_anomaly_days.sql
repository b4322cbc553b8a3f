WITH calendar AS (
    SELECT channel_id, unnest(generate_series(DATE '2024-03-04', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS full_date
    FROM channels
),
weeks AS (
    SELECT channel_id, full_date, back, coalesce(revenue, 0) AS earned
    FROM (SELECT *, unnest(range(10))::INT AS back FROM calendar)
    LEFT JOIN channel_revenue ON channel = channel_id AND order_date = full_date - 7 * back
),
usual AS (
    SELECT *, quantile_disc(earned, 0.5) FILTER (back > 0) OVER (PARTITION BY channel_id, full_date) AS expected
    FROM weeks
),
with_spread AS (
    SELECT channel_id, full_date, max(earned) FILTER (back = 0) AS revenue, expected,
        quantile_disc(abs(earned - expected), 0.5) FILTER (back > 0) AS spread
    FROM usual
    GROUP BY ALL
)
SELECT *, (revenue - expected)::DOUBLE / spread::DOUBLE AS score
FROM with_spread
WHERE spread > 0 AND abs(revenue - expected) > 5 * spread
