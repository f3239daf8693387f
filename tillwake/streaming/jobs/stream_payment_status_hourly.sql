SELECT date_trunc('hour', created_at) AS hour, status, count(*) AS payment_count,
       sum(amount)::DECIMAL(18, 2) AS total_amount
FROM accepted_messages
WHERE source_table = 'payments' AND is_deleted = 0
GROUP BY ALL
