SELECT o.created_at::DATE AS day, p.category, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
FROM items_now AS i
JOIN orders_now AS o USING (order_id)
LEFT JOIN products_last_known AS p ON p.id = i.product_id
WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at IS NOT NULL
GROUP BY ALL
