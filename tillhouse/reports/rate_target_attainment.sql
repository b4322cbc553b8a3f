WITH order_lines AS (SELECT order_id, count(*) AS lines FROM unique_items GROUP BY ALL),
actuals AS (
    SELECT target_id, count(*) AS taken, coalesce(sum(final_amount), 0) AS revenue,
        count(*) FILTER (lower(trim(status, ' ')) = 'fulfilled') AS fulfilled, count(*) FILTER (lines > 1) AS upsold
    FROM target_orders
    LEFT JOIN order_lines USING (order_id)
    GROUP BY target_id
),
answers AS (
    SELECT target_id, count(*) AS answers, avg(score) AS mean_score
    FROM target_orders
    JOIN (SELECT DISTINCT * FROM order_ratings WHERE score BETWEEN 1 AND 5) USING (order_id)
    GROUP BY target_id
),
traffic AS (
    SELECT target_id, sum(visits) AS counted
    FROM (
        SELECT visits, visit_date, unnest(['channel', 'store', 'team', 'employee']) AS target_level,
            unnest([channel::VARCHAR, v.store_id, team_id, employee_id]) AS owner
        FROM (SELECT DISTINCT * FROM visit_counts) v
        LEFT JOIN employees USING (employee_id)
    ) v
    JOIN read_targets t ON t.target_level = v.target_level AND t.owner = v.owner
        AND t.year = year(visit_date) AND month_number = month(visit_date)
    GROUP BY target_id
),
costs AS (
    SELECT target_id, coalesce(sum(c.revenue), 0) AS earned,
        sum(coalesce(round(c.revenue::DECIMAL(28, 2) * c.commission_rate, 2), 0)
            + coalesce(order_count * customer_acquisition_cost::DECIMAL(28, 2), 0)
            + coalesce(round(s.monthly_fixed_cost * 100 / day(last_day(snapshot_date)))::BIGINT * 0.01, 0)) AS spent
    FROM channel_snapshots s
    JOIN read_targets t ON target_level = 'channel' AND t.channel = s.channel_id
        AND t.year = year(snapshot_date) AND month_number = month(snapshot_date)
    LEFT JOIN staged_channels c ON c.channel_id = s.channel_id AND c.order_date = snapshot_date
    GROUP BY target_id
)
SELECT target_id, target_level, owner, year, month_number AS month, coalesce(taken, 0) AS orders,
    coalesce(counted, 0)::BIGINT AS visits, coalesce(answers, 0) AS ratings, fulfilled / taken AS fulfilment_rate,
    if(counted > 0, coalesce(taken, 0) / counted, NULL) AS conversion_rate, target_conversion_rate,
    if(target_conversion_rate > 0, conversion_rate / target_conversion_rate, NULL) AS conversion_rate_attainment,
    upsold / taken AS upsell_rate, target_upsell_rate,
    if(target_upsell_rate > 0, upsell_rate / target_upsell_rate, NULL) AS upsell_rate_attainment,
    mean_score AS customer_satisfaction, target_customer_satisfaction,
    if(target_customer_satisfaction > 0, mean_score / target_customer_satisfaction, NULL)
        AS customer_satisfaction_attainment,
    if(spent > 0, (earned - spent)::DOUBLE / spent, NULL) AS roi, target_roi,
    if(target_roi > 0, roi / target_roi, NULL) AS roi_attainment,
    revenue::DOUBLE / taken AS avg_order, target_avg_order,
    if(target_avg_order > 0, avg_order / target_avg_order, NULL) AS avg_order_attainment
FROM read_targets
LEFT JOIN rate_targets USING (target_id)
LEFT JOIN actuals USING (target_id)
LEFT JOIN answers USING (target_id)
LEFT JOIN traffic USING (target_id)
LEFT JOIN costs USING (target_id)
