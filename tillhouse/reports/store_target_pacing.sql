WITH target_days AS (
    SELECT *, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (
        SELECT *, make_date(year, month_number, 1) AS first_day
        FROM read_targets
        WHERE target_level = 'store' AND store_id IS NOT NULL AND target_revenue IS NOT NULL
            AND year BETWEEN 2024 AND 2027 AND month_number IS NOT NULL
    )
)
SELECT t.target_id, full_date, t.store_id, coalesce(sum(final_amount), 0) AS revenue_to_date,
    round((target_revenue * 1000)::BIGINT * day(full_date) // day(last_day(full_date)) * 0.001, 2)::DECIMAL(38, 2)
        AS target_to_date,
    revenue_to_date - target_to_date AS ahead_by
FROM target_days t
LEFT JOIN target_orders o ON o.target_id = t.target_id AND order_date <= full_date
GROUP BY t.target_id, full_date, t.store_id, target_revenue
