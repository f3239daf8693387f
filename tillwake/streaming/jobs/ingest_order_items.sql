SELECT id AS order_item_id, order_id, product_id, quantity, unit_price,
       (quantity * unit_price)::DECIMAL(18, 2) AS revenue, _version, is_deleted
FROM accepted_messages
WHERE source_table = 'order_items'
