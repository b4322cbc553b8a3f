SELECT * FROM staged_sales WHERE order_date = DATE '2025-01-24'
