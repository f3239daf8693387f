SELECT order_id, event_time, op, status, total_amount, is_deleted
FROM order_changes
ORDER BY event_time DESC, _version DESC, order_id DESC
LIMIT 30
