SELECT date_trunc('minute', created_at) AS minute, count(*) AS orders,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM logged_now
WHERE source_table = 'orders' AND status IN ('paid', 'shipped', 'delivered')
GROUP BY ALL
