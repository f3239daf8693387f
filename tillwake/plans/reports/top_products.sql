SELECT name AS product, category, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
FROM item_changes AS i JOIN products_last_known AS p ON p.id = i.product_id
WHERE i.is_deleted = 0 AND i.event_time::DATE = '2024-02-01'
GROUP BY ALL
ORDER BY units_sold DESC, product NULLS LAST, category NULLS LAST
LIMIT 10
