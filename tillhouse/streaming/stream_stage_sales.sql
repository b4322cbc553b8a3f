SELECT order_id, order_item_id, order_date, channel_id, product_id, qty, subtotal, cost_at_sale, profit_amount
FROM staged_sales
