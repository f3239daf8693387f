SELECT id, sku, name, category, price, stock_qty, updated_at, _version, is_deleted
FROM accepted_messages
WHERE source_table = 'products'
