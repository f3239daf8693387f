WITH all_rows AS (
    SELECT 'customer_versions' AS table_name, id, _version, event_time, op, is_deleted
    FROM customer_versions
    UNION ALL
    SELECT 'product_versions', id, _version, event_time, op, is_deleted FROM product_versions
    UNION ALL
    SELECT 'order_versions', order_id, _version, event_time, op, is_deleted FROM order_versions
    UNION ALL
    SELECT 'order_item_versions', order_item_id, _version, event_time, op, is_deleted
    FROM order_item_versions
    UNION ALL
    SELECT 'payment_versions', payment_id, _version, event_time, op, is_deleted
    FROM payment_versions
)
SELECT *, count(*) OVER (PARTITION BY table_name, id) - 1 AS rows_expired
FROM all_rows WHERE event_time <= '2024-01-02 12:00:00'
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_name, id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
UNION ALL
SELECT DISTINCT *, 0 FROM all_rows WHERE event_time > '2024-01-02 12:00:00'
