SELECT order_id, _version, event_time, strftime(event_time, '%Y%m')::INT AS event_month,
       op, status, total_amount, is_deleted
FROM order_changes
WHERE event_time >= '2024-01-31 12:00:00'
