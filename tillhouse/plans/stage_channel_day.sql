SELECT * FROM staged_channels WHERE order_date = DATE '2025-01-24'
