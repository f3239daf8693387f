WITH steps AS (
    SELECT order_id, CASE WHEN is_deleted = 1 THEN '(deleted)' ELSE status END AS to_status,
           lag(to_status, 1, '(new)') OVER (PARTITION BY order_id ORDER BY _version) AS from_status
    FROM order_changes
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM steps
GROUP BY ALL
