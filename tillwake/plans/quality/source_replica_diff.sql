WITH candidates AS (
    SELECT order_id, customer_id, status, total_amount, created_at, updated_at, _version,
           is_deleted, event_time, true AS is_stored
    FROM order_versions
    UNION ALL
    SELECT id, customer_id, status, total_amount, created_at, updated_at, _version,
           is_deleted, event_time, false
    FROM accepted_messages WHERE source_table = 'orders'
),
copies AS (
    SELECT * FROM candidates WHERE event_time <= '2024-02-02 00:00:00'
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY _version DESC, is_stored DESC, is_deleted DESC, event_time DESC)
)
SELECT coalesce(s.id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
            ELSE 'different' END AS problem,
       CASE WHEN problem = 'different' THEN concat_ws(',',
           if(s.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
           if(s.status IS DISTINCT FROM r.status, 'status', NULL),
           if(s.total_amount IS DISTINCT FROM r.total_amount, 'total_amount', NULL),
           if(date_trunc('ms', s.created_at) IS DISTINCT FROM r.created_at, 'created_at', NULL),
           if(date_trunc('ms', s.updated_at) IS DISTINCT FROM r.updated_at, 'updated_at', NULL))
       END AS differing_columns,
       r._version AS replica_version
FROM source_orders AS s FULL JOIN copies AS r ON s.id = r.order_id
WHERE differing_columns IS DISTINCT FROM ''
