SELECT minute AS time, revenue, order_count AS orders
FROM revenue_minutes
WHERE minute >= '2024-02-01 11:00:00'
ORDER BY time
