SELECT order_id, customer_id, status, total_amount, created_at, updated_at, _version FROM orders_now
