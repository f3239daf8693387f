SELECT count(*) AS latest_orders FROM orders_now
