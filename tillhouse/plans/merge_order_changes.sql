SELECT * EXCLUDE (recorded_at, changed_at, op) RENAME (change_id AS last_change_id) FROM corrected_orders
