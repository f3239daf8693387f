WITH members AS (
    SELECT *, unnest(json_keys(image)) AS field FROM accepted_messages WHERE is_deleted = 0
),
known(source_table, fields) AS (VALUES
    ('customers', ['id', 'email', 'full_name', 'country', 'created_at', 'updated_at']),
    ('products', ['id', 'sku', 'name', 'category', 'price', 'stock_qty', 'updated_at']),
    ('orders', ['id', 'customer_id', 'status', 'total_amount', 'created_at', 'updated_at']),
    ('order_items', ['id', 'order_id', 'product_id', 'quantity', 'unit_price']),
    ('payments', ['id', 'order_id', 'method', 'status', 'amount', 'created_at', 'updated_at']),
    ('inventory_events', ['id', 'product_id', 'change_qty', 'reason', 'created_at'])
)
SELECT topic, field, list_contains(fields, field) AS declared, count(*) AS changes,
       count(*) FILTER (json_type(image, field) = 'NULL') AS null_values,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members JOIN known USING (source_table)
GROUP BY ALL
