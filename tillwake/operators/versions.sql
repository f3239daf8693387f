-- Terms for the DuckDB checks: the states of the versioned tables.

-- A key's current row is its winning row, unless that is a delete.
customers_now AS (
    SELECT * FROM customer_versions
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),
products_now AS (
    SELECT * FROM product_versions
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),
orders_now AS (
    SELECT * FROM order_versions
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),
items_now AS (
    SELECT * FROM order_item_versions
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY order_item_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),
payments_now AS (
    SELECT * FROM payment_versions
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
),

-- A key's last known row ignores deletes.
customers_last_known AS (
    SELECT * FROM customer_versions WHERE is_deleted = 0
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY _version DESC, event_time DESC)
),
products_last_known AS (
    SELECT * FROM product_versions WHERE is_deleted = 0
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY _version DESC, event_time DESC)
),
orders_last_known AS (
    SELECT * FROM order_versions WHERE is_deleted = 0
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, event_time DESC)
),
payments_last_known AS (
    SELECT * FROM payment_versions WHERE is_deleted = 0
    QUALIFY 1 = row_number() OVER (PARTITION BY payment_id ORDER BY _version DESC, event_time DESC)
),

-- Of the copies of a change, the first captured counts.
order_changes AS (
    SELECT * FROM order_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id, _version ORDER BY event_time)
),
item_changes AS (
    SELECT * FROM order_item_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY order_item_id, _version ORDER BY event_time)
),
payment_changes AS (
    SELECT * FROM payment_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY payment_id, _version ORDER BY event_time)
),
ledger_events AS (
    SELECT DISTINCT * FROM inventory_ledger
)
