-- The outer joins keep the rules of an empty table in the result.
WITH checked(table_name, is_row, outcomes) AS (
    SELECT 'customer_versions', is_row, [
        ('email', 'not_null', email IS NULL),
        ('full_name', 'not_null', full_name IS NULL),
        ('country', 'not_null', country IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('updated_at', 'not_null', updated_at IS NULL),
        ('email', 'unique', count(email) OVER (PARTITION BY email) > 1)]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM customers_now) ON true
    UNION ALL
    SELECT 'product_versions', is_row, [
        ('sku', 'not_null', sku IS NULL),
        ('name', 'not_null', name IS NULL),
        ('category', 'not_null', category IS NULL),
        ('price', 'not_null', price IS NULL),
        ('stock_qty', 'not_null', stock_qty IS NULL),
        ('updated_at', 'not_null', updated_at IS NULL),
        ('price', 'range', price < 0),
        ('stock_qty', 'range', stock_qty < 0),
        ('sku', 'unique', count(sku) OVER (PARTITION BY sku) > 1)]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM products_now) ON true
    UNION ALL
    SELECT 'order_versions', is_row, [
        ('customer_id', 'not_null', customer_id IS NULL),
        ('status', 'not_null', status IS NULL),
        ('total_amount', 'not_null', total_amount IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('updated_at', 'not_null', updated_at IS NULL),
        ('total_amount', 'range', total_amount < 0),
        ('status', 'enum', status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'))]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM orders_now) ON true
    UNION ALL
    SELECT 'order_item_versions', is_row, [
        ('order_id', 'not_null', order_id IS NULL),
        ('product_id', 'not_null', product_id IS NULL),
        ('quantity', 'not_null', quantity IS NULL),
        ('unit_price', 'not_null', unit_price IS NULL),
        ('quantity', 'range', quantity < 1),
        ('unit_price', 'range', unit_price < 0)]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM items_now) ON true
    UNION ALL
    SELECT 'payment_versions', is_row, [
        ('order_id', 'not_null', order_id IS NULL),
        ('method', 'not_null', method IS NULL),
        ('status', 'not_null', status IS NULL),
        ('amount', 'not_null', amount IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('updated_at', 'not_null', updated_at IS NULL),
        ('amount', 'range', amount < 0),
        ('method', 'enum', method NOT IN ('card', 'bank_transfer', 'ewallet')),
        ('status', 'enum', status NOT IN ('pending', 'success', 'failed'))]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM payments_now) ON true
    UNION ALL
    SELECT 'inventory_ledger', is_row, [
        ('product_id', 'not_null', product_id IS NULL),
        ('change_qty', 'not_null', change_qty IS NULL),
        ('reason', 'not_null', reason IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('reason', 'enum', reason NOT IN ('sale', 'restock', 'adjustment'))]
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM ledger_events) ON true
)
SELECT table_name, outcome[1] AS column_name, outcome[2] AS rule,
       count(*) FILTER (is_row AND outcome[3]) AS violations
FROM (SELECT table_name, is_row, unnest(outcomes) AS outcome FROM checked)
GROUP BY ALL
