WITH outputs(table_name, row_count, control_total) AS (
    SELECT 'dim_customers', count(*), sum(is_deleted)
    FROM accepted_messages WHERE source_table = 'customers'
    UNION ALL
    SELECT 'dim_products', count(*), sum(price)
    FROM accepted_messages WHERE source_table = 'products'
    UNION ALL
    SELECT 'fact_orders', count(*), sum(total_amount)
    FROM accepted_messages WHERE source_table = 'orders'
    UNION ALL
    SELECT 'order_status_history', count(*), sum(total_amount)
    FROM accepted_messages WHERE source_table = 'orders'
    UNION ALL
    SELECT 'fact_order_items', count(*), sum(quantity * unit_price)
    FROM accepted_messages WHERE source_table = 'order_items'
    UNION ALL
    SELECT 'fact_payments', count(*), sum(amount)
    FROM accepted_messages WHERE source_table = 'payments'
    UNION ALL
    SELECT 'fact_inventory_events', count(*), sum(change_qty)
    FROM accepted_messages WHERE source_table = 'inventory_events'
    UNION ALL
    SELECT 'agg_revenue_per_minute', count(DISTINCT date_trunc('minute', created_at)),
           sum(total_amount)
    FROM accepted_messages WHERE source_table = 'orders' AND is_deleted = 0 AND status = 'paid'
    UNION ALL
    SELECT 'agg_product_sales_daily', count(DISTINCT (event_time::DATE, product_id)),
           sum(quantity * unit_price)
    FROM accepted_messages WHERE source_table = 'order_items' AND is_deleted = 0
    UNION ALL
    SELECT 'agg_payment_status_hourly', count(DISTINCT (date_trunc('hour', created_at), status)),
           sum(amount)
    FROM accepted_messages WHERE source_table = 'payments' AND is_deleted = 0
    UNION ALL
    SELECT 'dead_letters', count(*), 0 FROM dead_messages
)
SELECT table_name, row_count, coalesce(control_total, 0)::DECIMAL(18, 2) AS control_total
FROM outputs
