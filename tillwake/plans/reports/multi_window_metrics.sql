WITH bases AS (
    SELECT 'current' AS basis, * FROM orders_now
    UNION ALL
    SELECT 'versions', * FROM order_changes WHERE is_deleted = 0
),
windows(basis, label, minutes) AS (
    VALUES ('current', '5 minutes', 5), ('current', '15 minutes', 15), ('current', '1 hour', 60),
           ('versions', '5 minutes', 5), ('versions', '15 minutes', 15), ('versions', '1 hour', 60)
)
SELECT w.basis, w.label AS "window", count(order_id) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM windows AS w
LEFT JOIN bases AS b
    ON b.basis = w.basis AND status IN ('paid', 'shipped', 'delivered')
    AND created_at >= TIMESTAMP '2024-02-01 12:00:00' - to_minutes(w.minutes)
GROUP BY ALL
