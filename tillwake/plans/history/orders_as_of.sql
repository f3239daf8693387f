SELECT order_id, customer_id, status, total_amount, created_at, updated_at, _version
FROM order_versions
WHERE event_time <= '2024-02-01 11:55:00'
QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
