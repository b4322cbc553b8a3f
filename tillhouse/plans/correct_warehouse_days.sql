WITH order_lines AS (SELECT order_id, count(*) AS lines, sum(net) AS amount FROM priced_items GROUP BY ALL),
cells AS (
    SELECT order_date, coalesce(s.channel_id, 0) AS channel_id,
        (coalesce(channel_name, 'UNKNOWN'), coalesce(type, 'UNKNOWN'), coalesce(commission_rate, 0),
            coalesce(monthly_fixed_cost, 0), coalesce(avg_acquisition_cost, 0)) AS terms,
        count(*) AS order_count, coalesce(sum(final_amount), 0) AS revenue,
        coalesce(sum(lines), 0)::BIGINT AS lines, coalesce(sum(amount), 0) AS amount
    FROM corrected_orders o
    LEFT JOIN order_lines USING (order_id)
    LEFT JOIN channel_snapshots s ON s.channel_id = o.channel AND s.snapshot_date = o.order_date
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_date, channel_id, order_count, revenue, lines AS staged_lines, amount AS staged_amount,
    lines AS fact_lines, amount AS fact_amount, min(order_date) OVER version AS from_date,
    nullif(max(order_date) OVER version, max(order_date) OVER ()) AS to_date
FROM (
    SELECT *, order_date - row_number() OVER (PARTITION BY channel_id, terms ORDER BY order_date)::INT AS run FROM cells
)
WINDOW version AS (PARTITION BY channel_id, terms, run)
