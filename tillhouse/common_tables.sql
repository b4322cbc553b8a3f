-- What the queries' SQL statements have in common.
WITH unique_orders AS (SELECT DISTINCT * FROM retail_orders),
unique_items AS (SELECT DISTINCT * FROM order_items),
last_order_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_orders AS (
    SELECT * FROM unique_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
    UNION ALL BY NAME
    SELECT * FROM last_order_changes WHERE op <> 'D'
),
dated_orders AS (
    SELECT o.*,
        date_trunc('month', order_date)::DATE AS month_start,
        coalesce(s.channel_id, 0) AS channel_id,
        coalesce(s.channel_name, 'UNKNOWN') AS channel_name,
        coalesce(s.type, 'UNKNOWN') AS channel_type,
        coalesce(s.commission_rate, 0)::DECIMAL(6, 4) AS commission_rate,
        coalesce(s.monthly_fixed_cost, 0) AS monthly_fixed_cost,
        coalesce(s.avg_acquisition_cost, 0) AS customer_acquisition_cost,
        s.avg_acquisition_cost
    FROM unique_orders o
    LEFT JOIN channel_snapshots s ON s.channel_id = o.channel AND s.snapshot_date = o.order_date
    WHERE order_date IS NOT NULL
),
priced_items AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) - coalesce(discount, 0) AS net FROM unique_items
),
sold_lines AS (
    SELECT o.* RENAME (recorded_at AS order_recorded_at),
        i.* EXCLUDE (order_id),
        p.product_id AS listed_product_id,
        p.cost_price,
        coalesce(p.category, 'UNKNOWN') AS category,
        coalesce(p.brand, 'UNKNOWN') AS brand,
        quantity * coalesce(p.cost_price, 0)::DECIMAL(28, 2) AS cost,
        net - cost AS profit
    FROM priced_items i
    JOIN dated_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
),
staged_sales AS (
    SELECT order_date AS run_date, order_date, order_id, item_id AS order_item_id,
        customer_id, store_id, employee_id, channel_id, coalesce(product_id, '0') AS product_id,
        quantity AS qty, unit_price, coalesce(discount, 0) AS discount_amount,
        net::DECIMAL(18, 2) AS subtotal, cost::DECIMAL(18, 2) AS cost_at_sale, profit::DECIMAL(18, 2) AS profit_amount,
        payment_method, status
    FROM sold_lines
),
staged_channels AS (
    SELECT order_date AS run_date, order_date, channel_id,
        channel_name, channel_type, commission_rate, monthly_fixed_cost, customer_acquisition_cost,
        count(*) AS order_count, coalesce(sum(final_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM dated_orders
    GROUP BY ALL
),
channel_sightings AS (SELECT * EXCLUDE (run_date, order_count, revenue) FROM staged_channels),
channel_runs AS (
    SELECT * EXCLUDE (order_date), min(order_date) AS first_day, max(order_date) AS last_day
    FROM (
        SELECT *, order_date - row_number() OVER (
            PARTITION BY channel_id, channel_name, channel_type, commission_rate, monthly_fixed_cost,
                customer_acquisition_cost
            ORDER BY order_date
        )::INT AS run
        FROM channel_sightings
    )
    GROUP BY ALL
),
versioned_lines AS (
    SELECT l.*, r.first_day AS channel_from_date
    FROM sold_lines l
    JOIN channel_runs r ON r.channel_id = l.channel_id AND l.order_date BETWEEN r.first_day AND r.last_day
),
channel_revenue AS (
    SELECT channel, order_date, coalesce(sum(final_amount), 0) AS revenue FROM dated_orders GROUP BY ALL
),
read_targets AS (
    SELECT *,
        list_position(
            ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
                'november', 'december'],
            lower(trim(month, ' '))
        ) AS month_number,
        CASE target_level
            WHEN 'channel' THEN channel::VARCHAR
            WHEN 'store' THEN store_id
            WHEN 'team' THEN team_id
            WHEN 'employee' THEN employee_id
        END AS owner
    FROM monthly_targets
),
target_orders AS (
    SELECT t.target_id, o.*
    FROM (
        SELECT o.*, unnest(['channel', 'store', 'team', 'employee']) AS target_level,
            unnest([o.channel::VARCHAR, o.store_id, e.team_id, o.employee_id]) AS owner
        FROM dated_orders o
        LEFT JOIN employees e ON e.employee_id = o.employee_id
    ) o
    JOIN read_targets t ON t.target_level = o.target_level AND t.owner = o.owner
        AND t.year = year(o.order_date) AND t.month_number = month(o.order_date)
),
split_lines AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') AS line,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN raw_fields] AS fields
    FROM export_lines
    WHERE feed IN ('orders', 'products') AND line_no <> 1
),
checked_lines AS (
    SELECT *,
        CASE
            WHEN line = '' THEN 'blank'
            WHEN array_to_string(raw_fields, ',') <> line THEN 'shape'
            WHEN len(fields) <> if(feed = 'orders', 11, 8) THEN 'shape'
            WHEN fields[1] IS NULL THEN 'no_id'
            WHEN list_bool_or([
                NOT regexp_full_match(f, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                FOR f IN if(feed = 'orders', fields[7:9], fields[5:6])
            ]) THEN 'bad_value'
            WHEN feed = 'products' AND NOT regexp_full_match(fields[7], '-?[0-9]{1,9}') THEN 'bad_value'
            WHEN feed = 'orders' AND (
                len(fields[2]) <> 10 OR try_cast(fields[2] AS DATE)::VARCHAR IS DISTINCT FROM fields[2]
            ) THEN 'bad_value'
        END AS reason
    FROM split_lines
)
