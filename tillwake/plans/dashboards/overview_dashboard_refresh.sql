WITH additions AS (
    SELECT * FROM accepted_messages WHERE is_deleted = 0
),
figures(panel, position, value) AS (
    SELECT 'revenue_per_minute', row_number() OVER (ORDER BY min(created_at)), sum(total_amount)
    FROM additions
    WHERE source_table = 'orders' AND status = 'paid' AND created_at >= '2024-03-01 11:00:00'
    GROUP BY date_trunc('minute', created_at)
    UNION ALL
    SELECT 'payment_success_rate', 1, 0.01 * round_even(
        10000 * count(*) FILTER (status = 'success') / nullif(count(*), 0), 0)::INT
    FROM additions
    WHERE source_table = 'payments' AND status IN ('success', 'failed')
        AND created_at >= '2024-02-29 12:00:00'
    UNION ALL
    SELECT 'active_orders', 1, count(*) FROM logged_now WHERE source_table = 'orders'
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY sum(i.quantity) DESC) AS n, sum(i.quantity)
    FROM additions AS i JOIN logged_last_known AS p ON p.id = i.product_id
    WHERE i.source_table = 'order_items' AND p.source_table = 'products'
        AND i.event_time::DATE = '2024-03-01'
    GROUP BY p.name, p.category
    QUALIFY n <= 10
    UNION ALL
    SELECT 'live_orders', row_number() OVER (ORDER BY created_at DESC, id DESC) AS n, total_amount
    FROM logged_now WHERE source_table = 'orders'
    QUALIFY n <= 25
)
SELECT panel, position::INT AS position, value::DECIMAL(18, 2) AS value FROM figures
