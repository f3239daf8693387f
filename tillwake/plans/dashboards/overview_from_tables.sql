WITH figures(panel, position, value) AS (
    SELECT 'revenue_per_minute', row_number() OVER (ORDER BY minute), revenue
    FROM revenue_minutes WHERE minute >= '2024-02-01 11:00:00'
    UNION ALL
    SELECT 'payment_success_rate', 1, 0.01 * round_even(
        10000 * count(*) FILTER (status = 'success') / nullif(count(*), 0), 0)::INT
    FROM payment_changes
    WHERE is_deleted = 0 AND status IN ('success', 'failed') AND created_at >= '2024-01-31 12:00:00'
    UNION ALL
    SELECT 'active_orders', 1, count(*) FROM orders_now
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY coalesce(sum(quantity), 0) DESC) AS n,
           coalesce(sum(quantity), 0)
    FROM item_changes AS i JOIN products_last_known AS p ON p.id = i.product_id
    WHERE i.is_deleted = 0 AND i.event_time::DATE = '2024-02-01'
    GROUP BY p.name, p.category
    QUALIFY n <= 10
    UNION ALL
    SELECT 'live_orders', row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS n,
           total_amount
    FROM orders_now
    QUALIFY n <= 25
)
SELECT panel, position::INT AS position, value::DECIMAL(18, 2) AS value FROM figures
