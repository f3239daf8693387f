SELECT id AS event_id, product_id, change_qty, reason, created_at
FROM accepted_messages
WHERE source_table = 'inventory_events'
