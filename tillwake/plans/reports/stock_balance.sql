SELECT event_id, product_id, created_at, change_qty, balance FROM stock_steps
