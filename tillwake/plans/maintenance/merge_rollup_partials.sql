SELECT event_time::DATE AS day, product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT hour(event_time)) AS partials
FROM item_changes
WHERE is_deleted = 0
GROUP BY ALL
