SELECT 'pre_aggregated_table' AS source, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM order_changes
WHERE is_deleted = 0 AND status = 'paid' AND created_at >= '2024-02-01 11:00:00'
UNION ALL
SELECT 'fact_table_scan', count(*), coalesce(sum(total_amount), 0)::DECIMAL(18, 2)
FROM orders_now
WHERE status IN ('paid', 'shipped', 'delivered') AND created_at >= '2024-02-01 11:00:00'
