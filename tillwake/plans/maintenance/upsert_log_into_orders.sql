WITH target AS (
    SELECT order_id, customer_id, status, total_amount, created_at, updated_at, _version, is_deleted
    FROM order_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),
incoming AS (
    SELECT id AS order_id, customer_id, status, total_amount, created_at, updated_at, _version,
           is_deleted
    FROM accepted_messages WHERE source_table = 'orders'
    QUALIFY _version = max(_version) OVER (PARTITION BY id)
),
winners AS (
    SELECT i.*, CASE WHEN i.is_deleted = 1 THEN 'deleted' WHEN t.order_id IS NULL THEN 'inserted'
                     ELSE 'updated' END AS action
    FROM incoming AS i LEFT JOIN target AS t ON t.order_id = i.order_id
    WHERE t.order_id IS NULL OR t._version < i._version
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN winners USING (order_id)
