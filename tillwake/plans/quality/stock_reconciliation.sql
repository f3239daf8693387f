SELECT id AS product_id, stock_qty AS reported_stock,
       coalesce(arg_max(balance, step), opening) AS ledger_stock,
       stock_qty - ledger_stock AS difference,
       count(*) FILTER (previous > 0 AND balance = 0) AS stockouts,
       coalesce(sum(balance - previous - change_qty), 0)::BIGINT AS oversold_units
FROM products_now AS p
JOIN opening_stock AS o ON o.product_id = p.id
LEFT JOIN stock_steps AS s ON s.product_id = p.id
GROUP BY id, stock_qty, opening
