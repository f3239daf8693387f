SELECT payment_id, customer_id, p.created_at,
       count(*) OVER (PARTITION BY customer_id ORDER BY p.created_at
                      RANGE INTERVAL 30 MINUTES PRECEDING) AS failures_in_window
FROM payments_last_known AS p JOIN orders_last_known AS o USING (order_id)
WHERE p.status = 'failed' AND p.created_at IS NOT NULL AND customer_id IS NOT NULL
QUALIFY failures_in_window >= 5
