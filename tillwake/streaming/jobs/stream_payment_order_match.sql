WITH inserts AS (
    SELECT * FROM accepted_messages WHERE op = 'c'
    QUALIFY 1 = row_number() OVER (PARTITION BY topic, id ORDER BY log_offset, partition_no)
)
SELECT p.id AS payment_id, p.order_id, p.amount, o.customer_id,
       epoch_us(p.appended_at) // 1000 - epoch_us(o.appended_at) // 1000 AS lag_ms
FROM inserts AS p
LEFT JOIN inserts AS o
    ON o.source_table = 'orders' AND o.id = p.order_id
    AND o.appended_at BETWEEN p.appended_at - INTERVAL 1 HOUR AND p.appended_at + INTERVAL 1 HOUR
WHERE p.source_table = 'payments'
