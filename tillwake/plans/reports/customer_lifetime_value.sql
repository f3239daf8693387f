SELECT full_name AS customer, country,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS lifetime_value, count(*) AS total_orders
FROM orders_now AS o JOIN customers_last_known AS c ON c.id = o.customer_id
WHERE status IN ('paid', 'shipped', 'delivered')
GROUP BY ALL
ORDER BY lifetime_value DESC, full_name NULLS LAST, country NULLS LAST
LIMIT 20
