SELECT id AS order_id, customer_id, status, total_amount, created_at, updated_at,
       _version, is_deleted
FROM accepted_messages
WHERE source_table = 'orders'
