WITH checks(order_id, check_name, expected, actual) AS (
    SELECT order_id, 'items', total_amount,
           (SELECT coalesce(sum(quantity * unit_price), 0) FROM items_now AS i
            WHERE i.order_id = o.order_id)
    FROM orders_now AS o WHERE total_amount IS NOT NULL
    UNION ALL
    SELECT order_id, 'payments', if(status IN ('paid', 'shipped', 'delivered'), total_amount, 0),
           (SELECT coalesce(sum(amount), 0) FROM payments_now AS p
            WHERE p.order_id = o.order_id AND p.status = 'success')
    FROM orders_now AS o WHERE total_amount IS NOT NULL
)
SELECT order_id, check_name, expected::DECIMAL(18, 2) AS expected, actual::DECIMAL(18, 2) AS actual,
       (actual - expected)::DECIMAL(18, 2) AS difference
FROM checks
WHERE actual <> expected
