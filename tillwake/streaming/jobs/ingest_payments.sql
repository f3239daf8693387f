SELECT id AS payment_id, order_id, method, status, amount, created_at, updated_at,
       _version, is_deleted
FROM accepted_messages
WHERE source_table = 'payments'
