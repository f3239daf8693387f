WITH live(table_name, id, order_id) AS (
    SELECT 'order_versions', order_id, order_id FROM orders_now
    UNION ALL SELECT 'order_item_versions', order_item_id, order_id FROM items_now
    UNION ALL SELECT 'payment_versions', payment_id, order_id FROM payments_now
)
SELECT *, 1 + greatest((SELECT max(_version) FROM order_versions),
                       (SELECT max(_version) FROM order_item_versions),
                       (SELECT max(_version) FROM payment_versions)) AS _version,
       TIMESTAMP '2024-02-01 12:00:00' AS event_time
FROM live
WHERE order_id IN (
    SELECT order_id FROM orders_now
    WHERE status = 'cancelled' AND updated_at < '2024-02-01 11:59:50')
