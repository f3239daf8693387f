WITH sales AS (
    SELECT order_item_id, min(event_time) AS sold_at FROM order_item_versions GROUP BY ALL
)
SELECT order_item_id, product_id, sold_at, unit_price,
       CASE WHEN p.is_deleted = 0 THEN p.price END AS list_price,
       (list_price - unit_price)::DECIMAL(18, 2) AS discount
FROM items_now AS i
JOIN sales USING (order_item_id)
LEFT JOIN product_versions AS p ON p.id = i.product_id AND p.event_time <= sold_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_item_id ORDER BY p._version DESC, p.is_deleted DESC, p.event_time DESC)
