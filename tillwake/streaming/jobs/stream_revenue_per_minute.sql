SELECT date_trunc('minute', created_at) AS minute, count(*) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM accepted_messages
WHERE source_table = 'orders' AND is_deleted = 0 AND status = 'paid'
GROUP BY ALL
