SELECT id AS order_id, customer_id, status, total_amount,
       date_trunc('ms', created_at) AS created_at, date_trunc('ms', updated_at) AS updated_at,
       TIMESTAMP '2024-02-02 00:00:00' AS event_time, 'r' AS op, 717120000000 AS _version,
       0 AS is_deleted
FROM source_orders
