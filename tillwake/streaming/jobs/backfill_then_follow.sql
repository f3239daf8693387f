WITH history AS (
    SELECT 'customers' AS source_table, * FROM customer_versions
    UNION ALL BY NAME SELECT 'products' AS source_table, * FROM product_versions
    UNION ALL BY NAME SELECT 'orders' AS source_table, order_id AS id, * FROM order_versions
    UNION ALL BY NAME
    SELECT 'order_items' AS source_table, order_item_id AS id, * FROM order_item_versions
    UNION ALL BY NAME SELECT 'payments' AS source_table, payment_id AS id, * FROM payment_versions
    UNION ALL BY NAME
    SELECT 'inventory_events' AS source_table, event_id AS id, * FROM inventory_ledger
),
changes AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, 1 AS side FROM history
        UNION ALL BY NAME SELECT *, 2 AS side FROM accepted_messages)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, id, if(source_table = 'inventory_events', 0, _version)
        ORDER BY side, event_time)
),
inputs(table_name, source_table) AS (
    VALUES ('customer_versions', 'customers'), ('product_versions', 'products'),
           ('order_versions', 'orders'), ('order_item_versions', 'order_items'),
           ('payment_versions', 'payments'), ('inventory_ledger', 'inventory_events')
),
contributions(table_name, bucket, product_id, status, units, amount) AS (
    SELECT 'agg_revenue_per_minute', date_trunc('minute', created_at), NULL, NULL, 1, total_amount
    FROM changes WHERE source_table = 'orders' AND is_deleted = 0 AND status = 'paid'
    UNION ALL
    SELECT 'agg_product_sales_daily', event_time::DATE::TIMESTAMP, product_id, NULL, quantity,
           quantity * unit_price
    FROM changes WHERE source_table = 'order_items' AND is_deleted = 0
    UNION ALL
    SELECT 'agg_payment_status_hourly', date_trunc('hour', created_at), NULL, status, 1, amount
    FROM changes WHERE source_table = 'payments' AND is_deleted = 0
)
SELECT table_name, bucket, product_id, status, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM contributions WHERE bucket IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, NULL, NULL, NULL, count(id), NULL
FROM inputs LEFT JOIN changes USING (source_table) GROUP BY table_name
