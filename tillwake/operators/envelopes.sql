-- Terms for the DuckDB checks: from the rows of the change log to its accepted changes.

log_messages AS (
    SELECT DISTINCT *, replace(topic, 'shop.public.', '') AS source_table
    FROM change_log
    WHERE topic IN ('shop.public.customers', 'shop.public.products', 'shop.public.orders',
                    'shop.public.order_items', 'shop.public.payments',
                    'shop.public.inventory_events')
),
message_envelopes AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(whole, '$.payload') = 'OBJECT' THEN whole -> 'payload'
                   WHEN json_type(whole) = 'OBJECT' THEN whole END AS envelope
    FROM (SELECT *, try_cast(message AS JSON) AS whole FROM log_messages)
),
message_headers AS MATERIALIZED (
    SELECT *, envelope ->> 'op' AS op,
           (op IS NOT DISTINCT FROM 'd')::INT AS is_deleted,
           CASE WHEN op = 'd' THEN envelope -> 'before' ELSE envelope -> 'after' END AS image,
           try_cast(regexp_extract(image ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(envelope ->> 'ts_ms', '^-?[0-9]+$') AS BIGINT) AS ts_ms,
           try_cast(regexp_extract(envelope ->> '$.source.lsn', '^-?[0-9]+$') AS BIGINT) AS lsn,
           try_cast(regexp_extract(envelope ->> '$.source.txId', '^-?[0-9]+$') AS BIGINT) AS tx_id,
           CASE WHEN lsn > 0 THEN lsn WHEN ts_ms > 0 THEN ts_ms END AS _version
    FROM message_envelopes
),
judged_messages AS MATERIALIZED (
    SELECT *, '^[0-9-]{10}T[0-9:]{8}([.][0-9]{1,6})?(Z|[+-][0-9:]{2,5})$' AS instant,
           epoch_us(try_cast(regexp_extract(image ->> 'created_at', instant) AS TIMESTAMPTZ))
               // 1000 AS created_ms,
           epoch_us(try_cast(regexp_extract(image ->> 'updated_at', instant) AS TIMESTAMPTZ))
               // 1000 AS updated_ms,
           CASE WHEN envelope IS NULL THEN 'bad_json'
                WHEN coalesce(op, '') = '' THEN 'missing_op'
                WHEN op NOT IN ('c', 'u', 'd', 'r') THEN 'skipped'
                WHEN op IN ('u', 'd') AND source_table = 'inventory_events' THEN 'skipped'
                WHEN id IS NULL THEN 'missing_key'
                WHEN _version IS NULL THEN 'missing_version'
                WHEN op = 'd' OR source_table = 'order_items' THEN 'usable'
                WHEN created_ms IS NULL AND source_table <> 'products' THEN 'bad_timestamp'
                WHEN updated_ms IS NULL AND source_table <> 'inventory_events' THEN 'bad_timestamp'
                ELSE 'usable' END AS verdict
    FROM message_headers
),
dead_messages AS (
    SELECT topic, partition_no, log_offset, appended_at, verdict AS reason, message
    FROM judged_messages WHERE verdict NOT IN ('usable', 'skipped')
),
accepted_messages AS (
    SELECT *, '^(-?[0-9]+([.][0-9]{0,2})?)[0-9]*$' AS money,
           epoch_ms(coalesce(ts_ms, 0)) AS event_time,
           epoch_ms(coalesce(created_ms, 0)) AS created_at,
           epoch_ms(coalesce(updated_ms, 0)) AS updated_at,
           coalesce(try_cast(regexp_extract(image ->> 'customer_id', '^-?[0-9]+$') AS BIGINT), 0)
               AS customer_id,
           coalesce(try_cast(regexp_extract(image ->> 'order_id', '^-?[0-9]+$') AS BIGINT), 0)
               AS order_id,
           coalesce(try_cast(regexp_extract(image ->> 'product_id', '^-?[0-9]+$') AS BIGINT), 0)
               AS product_id,
           coalesce(try_cast(regexp_extract(image ->> 'quantity', '^-?[0-9]+$') AS INT), 0)
               AS quantity,
           coalesce(try_cast(regexp_extract(image ->> 'stock_qty', '^-?[0-9]+$') AS INT), 0)
               AS stock_qty,
           coalesce(try_cast(regexp_extract(image ->> 'change_qty', '^-?[0-9]+$') AS INT), 0)
               AS change_qty,
           coalesce(try_cast(regexp_extract(image ->> 'price', money, 1)
               AS DECIMAL(12, 2)), 0) AS price,
           coalesce(try_cast(regexp_extract(image ->> 'unit_price', money, 1)
               AS DECIMAL(12, 2)), 0) AS unit_price,
           coalesce(try_cast(regexp_extract(image ->> 'total_amount', money, 1)
               AS DECIMAL(12, 2)), 0) AS total_amount,
           coalesce(try_cast(regexp_extract(image ->> 'amount', money, 1)
               AS DECIMAL(12, 2)), 0) AS amount,
           coalesce(image ->> 'email', '') AS email,
           coalesce(image ->> 'full_name', '') AS full_name,
           coalesce(image ->> 'country', '') AS country,
           coalesce(image ->> 'sku', '') AS sku,
           coalesce(image ->> 'name', '') AS name,
           coalesce(image ->> 'category', '') AS category,
           coalesce(image ->> 'status', '') AS status,
           coalesce(image ->> 'method', '') AS method,
           coalesce(image ->> 'reason', '') AS reason
    FROM judged_messages WHERE verdict = 'usable'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY topic, id, CASE WHEN source_table <> 'inventory_events' THEN _version END
        ORDER BY log_offset, partition_no)
),
logged_now AS (
    SELECT * FROM accepted_messages
    QUALIFY is_deleted = 0 AND _version = max(_version) OVER (PARTITION BY topic, id)
),
logged_last_known AS (
    SELECT * FROM accepted_messages WHERE is_deleted = 0
    QUALIFY _version = max(_version) OVER (PARTITION BY topic, id)
),
resume_points AS (
    SELECT * FROM consumer_commits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY committed_at DESC, committed_offset DESC)
)
