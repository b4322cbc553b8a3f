SELECT fields[1] AS order_id, try_cast(fields[2] AS DATE) AS order_date, fields[3] AS customer_id,
    fields[4] AS store_id, fields[5] AS employee_id, fields[6] AS channel_name, coalesce(c.channel_id, 0) AS channel_id,
    try_cast(fields[7] AS DECIMAL(18, 2)) AS total_amount, try_cast(fields[8] AS DECIMAL(18, 2)) AS discount_amount,
    try_cast(fields[9] AS DECIMAL(18, 2)) AS final_amount, fields[10] AS payment_method, fields[11] AS status, line_id
FROM checked_lines
LEFT JOIN channels c ON c.channel_name = fields[6]
WHERE feed = 'orders' AND reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
