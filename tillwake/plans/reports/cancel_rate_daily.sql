WITH days AS (
    SELECT order_id, min(created_at)::DATE AS day
    FROM order_versions WHERE is_deleted = 0 GROUP BY ALL
)
SELECT day, count(*) FILTER (status = 'cancelled') AS cancelled, count(*) AS total,
       round_even(10000 * cancelled / nullif(total, 0), 0) / 100 AS cancel_rate_pct
FROM orders_last_known JOIN days USING (order_id)
WHERE day IS NOT NULL
GROUP BY day
ORDER BY day DESC
