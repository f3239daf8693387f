SELECT status,
       CASE status WHEN 'pending' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3
                   WHEN 'delivered' THEN 4 WHEN 'cancelled' THEN 5 ELSE 6 END AS stage,
       count(*) AS orders
FROM orders_now
GROUP BY status
ORDER BY stage, status
