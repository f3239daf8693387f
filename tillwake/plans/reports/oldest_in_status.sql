WITH waiting(queue, places, id, waiting_since) AS (
    SELECT 'pending_payments', 5, payment_id, created_at FROM payments_now WHERE status = 'pending'
    UNION ALL
    SELECT 'paid_orders', 3, order_id, updated_at FROM orders_now WHERE status = 'paid'
    UNION ALL
    SELECT 'cancelled_orders', 2, order_id, updated_at FROM orders_now
    WHERE status = 'cancelled' AND updated_at < '2024-02-01 11:59:50'
)
SELECT queue, (row_number() OVER (PARTITION BY queue ORDER BY waiting_since, id))::INT AS position,
       id, waiting_since
FROM waiting
WHERE waiting_since IS NOT NULL
QUALIFY position <= places
