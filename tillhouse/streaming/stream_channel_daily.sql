SELECT order_date, channel_id, channel_name, order_count, revenue FROM staged_channels
