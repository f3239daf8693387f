SELECT country, method, count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM payments_now AS p
LEFT JOIN orders_now AS o USING (order_id)
LEFT JOIN customers_now AS c ON c.id = o.customer_id
WHERE p.status = 'success'
GROUP BY ALL
