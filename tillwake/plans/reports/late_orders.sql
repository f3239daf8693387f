WITH waits AS (
    SELECT min(updated_at) FILTER (status = 'paid') AS paid_at,
           min(updated_at) FILTER (status IN ('shipped', 'delivered')) AS dispatched_at,
           coalesce(dispatched_at, TIMESTAMP '2024-02-01 12:00:00') AS waited_until,
           greatest(epoch_ms(waited_until) - epoch_ms(paid_at), 0) // 1000 AS wait_s
    FROM order_versions
    WHERE is_deleted = 0 AND order_id IN (
        SELECT order_id FROM orders_now WHERE status IN ('paid', 'shipped', 'delivered'))
    GROUP BY order_id
)
SELECT paid_at::DATE AS day, count(*) AS orders,
       count(*) FILTER (dispatched_at IS NULL) AS undispatched,
       count(*) FILTER (wait_s > 86400) AS late,
       list(wait_s ORDER BY wait_s)[(50 * count(*) + 99) // 100] AS median_wait_s,
       list(wait_s ORDER BY wait_s)[(95 * count(*) + 99) // 100] AS p95_wait_s
FROM waits
WHERE paid_at IS NOT NULL
GROUP BY day
