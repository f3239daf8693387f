WITH images AS (
    SELECT *, json_object(
        'id', order_id, 'customer_id', customer_id, 'status', status,
        'total_amount', total_amount::VARCHAR,
        'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
        'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%fZ')) AS image
    FROM order_changes
)
SELECT order_id, _version, 'shop.public.orders' AS topic,
       json_object('payload', json_object(
           'before', if(is_deleted = 1, image, NULL), 'after', if(is_deleted = 0, image, NULL),
           'op', op, 'ts_ms', epoch_ms(event_time),
           'source', json_object('lsn', _version, 'table', 'orders')))::VARCHAR AS message
FROM images
