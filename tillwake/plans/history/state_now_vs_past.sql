WITH past AS (
    SELECT * FROM order_versions
    WHERE event_time <= '2024-02-01 11:55:00'
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
)
SELECT 'current' AS snapshot, status, count(*) AS orders FROM orders_now GROUP BY status
UNION ALL
SELECT '5 minutes ago', status, count(*) FROM past GROUP BY status
ORDER BY snapshot, status
