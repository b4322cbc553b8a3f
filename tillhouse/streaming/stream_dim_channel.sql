WITH nights AS (
    SELECT snapshot_date, channel_id, channel_name, coalesce(type, 'UNKNOWN') AS channel_type,
        coalesce(commission_rate, 0)::DECIMAL(6, 4) AS commission_rate,
        coalesce(monthly_fixed_cost, 0) AS monthly_fixed_cost,
        coalesce(avg_acquisition_cost, 0) AS customer_acquisition_cost
    FROM channel_snapshots
),
runs AS (
    SELECT min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, * EXCLUDE (snapshot_date)
    FROM (
        SELECT *, snapshot_date - row_number() OVER (
            PARTITION BY channel_id, channel_name, channel_type, commission_rate, monthly_fixed_cost,
                customer_acquisition_cost
            ORDER BY snapshot_date
        )::INT AS run
        FROM nights
    )
    GROUP BY ALL
)
SELECT channel_id, first_day AS from_date, nullif(last_day, (SELECT max(snapshot_date) FROM nights)) AS to_date,
    * EXCLUDE (channel_id, first_day, last_day, run)
FROM runs
