SELECT 'order_versions' AS child_table, order_id AS child_id,
       'customer_id' AS fk_column, customer_id AS parent_id,
       if(customer_id IN (SELECT id FROM customer_versions), 'deleted', 'missing') AS problem
FROM orders_now WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_now)
UNION ALL
SELECT 'order_item_versions' AS child_table, order_item_id AS child_id,
       'order_id' AS fk_column, order_id AS parent_id,
       if(order_id IN (SELECT order_id FROM order_versions), 'deleted', 'missing') AS problem
FROM items_now WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_now)
UNION ALL
SELECT 'payment_versions' AS child_table, payment_id AS child_id,
       'order_id' AS fk_column, order_id AS parent_id,
       if(order_id IN (SELECT order_id FROM order_versions), 'deleted', 'missing') AS problem
FROM payments_now WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_now)
UNION ALL
SELECT 'order_item_versions' AS child_table, order_item_id AS child_id,
       'product_id' AS fk_column, product_id AS parent_id,
       if(product_id IN (SELECT id FROM product_versions), 'deleted', 'missing') AS problem
FROM items_now WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products_now)
UNION ALL
SELECT 'inventory_ledger' AS child_table, event_id AS child_id,
       'product_id' AS fk_column, product_id AS parent_id,
       if(product_id IN (SELECT id FROM product_versions), 'deleted', 'missing') AS problem
FROM ledger_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products_now)
