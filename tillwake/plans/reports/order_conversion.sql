SELECT count(*) FILTER (status = 'paid') AS paid_orders, count(*) AS total_orders,
       round_even(10000 * paid_orders / nullif(total_orders, 0), 0) / 100 AS conversion_pct
FROM orders_now
