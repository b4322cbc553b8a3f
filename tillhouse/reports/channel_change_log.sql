WITH compared AS (
    SELECT coalesce(t.order_date, e.order_date + 1) AS run_date, coalesce(t.channel_id, e.channel_id) AS channel_id,
        CASE WHEN e.channel_id IS NULL THEN 'new' WHEN t.channel_id IS NULL THEN 'expired' END AS presence,
        concat_ws(',',
            CASE WHEN t.channel_name <> e.channel_name THEN 'channel_name' END,
            CASE WHEN t.channel_type <> e.channel_type THEN 'channel_type' END,
            CASE WHEN t.commission_rate <> e.commission_rate THEN 'commission_rate' END,
            CASE WHEN t.monthly_fixed_cost <> e.monthly_fixed_cost THEN 'monthly_fixed_cost' END,
            CASE WHEN t.customer_acquisition_cost <> e.customer_acquisition_cost THEN 'customer_acquisition_cost' END
        ) AS changed_columns
    FROM channel_sightings t
    FULL JOIN channel_sightings e ON e.channel_id = t.channel_id AND e.order_date + 1 = t.order_date
)
SELECT run_date, channel_id, coalesce(presence, if(changed_columns = '', 'unchanged', 'changed')) AS outcome,
    changed_columns
FROM compared
WHERE run_date <= (SELECT max(order_date) FROM retail_orders)
