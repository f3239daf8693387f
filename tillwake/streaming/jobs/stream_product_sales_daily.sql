SELECT event_time::DATE AS day, product_id, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM accepted_messages
WHERE source_table = 'order_items' AND is_deleted = 0
GROUP BY ALL
