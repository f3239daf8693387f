SELECT o.order_id, o.customer_id, o.status, o.total_amount, o.created_at,
       c.full_name AS customer, c.country, bought.*, paid.*
FROM orders_now AS o
LEFT JOIN customers_now AS c ON c.id = o.customer_id,
LATERAL (
    SELECT count(*) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS items_amount
    FROM items_now AS i WHERE i.order_id = o.order_id
) AS bought,
LATERAL (
    SELECT count(*) AS payment_count,
           coalesce(sum(amount) FILTER (p.status = 'success'), 0)::DECIMAL(18, 2) AS paid_amount,
           arg_max_null(method, payment_id) AS last_method
    FROM payments_now AS p WHERE p.order_id = o.order_id
) AS paid
