SELECT coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_today,
       coalesce(sum(order_count), 0)::BIGINT AS orders_today
FROM revenue_minutes
WHERE minute::DATE = '2024-02-01'
