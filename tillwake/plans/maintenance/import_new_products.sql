WITH lines AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(price, '^[0-9]{1,10}([.][0-9]{1,2})?$') AS DECIMAL(12, 2)) AS price)
    FROM product_imports
),
sound AS (
    SELECT * FROM lines WHERE COLUMNS(*) IS NOT NULL AND stock_qty >= 0
)
SELECT line_id, sku, price,
       CASE WHEN line_id NOT IN (SELECT line_id FROM sound) THEN 'rejected'
            WHEN sku IN (SELECT sku FROM products_now) THEN 'exists'
            WHEN line_id NOT IN (SELECT min(line_id) FROM sound GROUP BY sku) THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM lines
