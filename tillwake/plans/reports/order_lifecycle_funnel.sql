WITH dated AS (
    SELECT *, min(created_at::DATE) OVER (PARTITION BY order_id) AS day
    FROM order_versions WHERE is_deleted = 0
)
SELECT day, count(DISTINCT order_id) AS created,
       count(DISTINCT order_id) FILTER (status IN ('paid', 'shipped', 'delivered')) AS reached_paid,
       count(DISTINCT order_id) FILTER (status IN ('shipped', 'delivered')) AS reached_shipped,
       count(DISTINCT order_id) FILTER (status = 'delivered') AS reached_delivered,
       count(DISTINCT order_id) FILTER (status = 'cancelled') AS ever_cancelled
FROM dated
WHERE day IS NOT NULL
GROUP BY day
