SELECT status, count(*) AS orders, sum(total_amount)::DECIMAL(18, 2) AS amount
FROM logged_now
WHERE source_table = 'orders'
GROUP BY status
