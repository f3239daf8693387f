-- Terms for the DuckDB checks: the stock ledger, replayed one event at a time.

opening_stock AS (
    SELECT id AS product_id, greatest(coalesce(stock_qty, 0), 0)::BIGINT AS opening
    FROM product_versions WHERE is_deleted = 0
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY _version, event_time)
),
stock_moves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at, event_id) AS step
    FROM ledger_events
    WHERE product_id IS NOT NULL AND change_qty IS NOT NULL AND created_at IS NOT NULL
),
stock_steps AS (
    WITH RECURSIVE replay(product_id, step, previous, balance) AS (
        SELECT product_id, 0::BIGINT, 0::BIGINT, coalesce(opening, 0)
        FROM stock_moves LEFT JOIN opening_stock USING (product_id)
        WHERE step = 1
        UNION ALL
        SELECT m.product_id, m.step, r.balance, greatest(r.balance + m.change_qty, 0)
        FROM replay AS r
        JOIN stock_moves AS m ON m.product_id = r.product_id AND m.step = r.step + 1
    )
    SELECT * FROM stock_moves JOIN replay USING (product_id, step)
)
