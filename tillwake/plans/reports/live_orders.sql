SELECT order_id, status, total_amount AS amount,
       (SELECT max(v.created_at) FROM order_versions AS v
        WHERE v.order_id = o.order_id AND v.is_deleted = 0) AS created_at
FROM orders_now AS o
ORDER BY 4 DESC NULLS LAST, order_id DESC
LIMIT 25
