WITH states AS (
    SELECT DISTINCT id, event_time,
           arg_max({'present': is_deleted = 0, 'value': CASE WHEN is_deleted = 0 THEN price END},
                   (_version, is_deleted, event_time))
               OVER (PARTITION BY id ORDER BY event_time) AS state
    FROM product_versions
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY event_time)
),
periods AS (
    SELECT id, event_time AS valid_from,
           lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS valid_to,
           state.value AS price
    FROM turns
    QUALIFY state.present
)
SELECT id AS product_id, valid_from, valid_to, price,
       (price - lag(price) OVER (PARTITION BY id ORDER BY valid_from))::DECIMAL(18, 2)
           AS price_change
FROM periods
