SELECT 'orders' AS metric, count(*) AS value FROM order_versions
UNION ALL SELECT 'payments', count(*) FROM payment_versions
UNION ALL SELECT 'inventory_events', count(*) FROM inventory_ledger
UNION ALL SELECT 'revenue_buckets', count(*) FROM revenue_minutes
