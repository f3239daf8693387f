WITH sales AS (
    SELECT event_time::DATE AS day, product_id, sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
    FROM accepted_messages
    WHERE source_table = 'order_items' AND is_deleted = 0
    GROUP BY ALL
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY units_sold DESC, s.product_id))::INT
           AS position,
       s.product_id, p.name AS product, units_sold, revenue
FROM sales AS s
LEFT JOIN logged_last_known AS p ON p.source_table = 'products' AND p.id = s.product_id
QUALIFY position <= 10
