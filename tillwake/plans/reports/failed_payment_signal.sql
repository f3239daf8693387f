SELECT customer_id, count(*) AS failed_payments,
       min(p.created_at) AS first_failed, max(p.created_at) AS last_failed
FROM payments_last_known AS p JOIN orders_last_known AS o USING (order_id)
WHERE p.status = 'failed' AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING failed_payments >= 5 AND date_diff('minute', first_failed, last_failed) <= 30
ORDER BY failed_payments DESC, customer_id
