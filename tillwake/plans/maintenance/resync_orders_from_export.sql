WITH winners AS (
    SELECT * FROM (
        SELECT *, true AS is_stored FROM order_versions
        UNION ALL BY NAME
        SELECT id AS order_id, customer_id, status, total_amount, created_at, updated_at, _version,
               is_deleted, event_time, false AS is_stored
        FROM accepted_messages WHERE source_table = 'orders')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY _version DESC, is_stored DESC, is_deleted DESC, event_time DESC)
),
exported AS (
    SELECT * REPLACE (date_trunc('ms', created_at) AS created_at,
                      date_trunc('ms', updated_at) AS updated_at)
    FROM source_orders
)
SELECT * FROM (
    SELECT coalesce(s.id, r.order_id) AS order_id,
           CASE WHEN r._version >= 717120000000 THEN NULL
                WHEN s.id IS NULL THEN if(r.is_deleted = 0, 'd', NULL)
                WHEN r.is_deleted IS DISTINCT FROM 0 THEN 'c'
                WHEN s.customer_id IS DISTINCT FROM r.customer_id
                    OR s.status IS DISTINCT FROM r.status
                    OR s.total_amount IS DISTINCT FROM r.total_amount
                    OR s.created_at IS DISTINCT FROM r.created_at
                    OR s.updated_at IS DISTINCT FROM r.updated_at THEN 'u' END AS op,
           s.* EXCLUDE (id), 717120000000 AS _version
    FROM exported AS s FULL JOIN winners AS r ON s.id = r.order_id
) WHERE op IS NOT NULL
