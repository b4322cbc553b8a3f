SELECT month_start, greatest(greatest(recorded_at, order_recorded_at)::DATE - order_date, 0)::INT AS days_late,
    count(*) AS lines, coalesce(sum(net), 0) AS amount,
    sum(count(*)) OVER (PARTITION BY month_start ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY month_start)
        AS loaded_share
FROM sold_lines
GROUP BY month_start, days_late
