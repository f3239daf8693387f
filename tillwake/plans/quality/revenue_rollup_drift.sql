WITH facts AS (
    SELECT date_trunc('minute', created_at) AS minute, count(*) AS settled,
           sum(total_amount) AS amount
    FROM orders_now
    WHERE status IN ('paid', 'shipped', 'delivered') AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT minute, coalesce(order_count, 0) AS rollup_orders, coalesce(settled, 0) AS fact_orders,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS rollup_revenue,
       coalesce(amount, 0)::DECIMAL(18, 2) AS fact_revenue
FROM revenue_minutes FULL JOIN facts USING (minute)
WHERE rollup_orders <> fact_orders OR rollup_revenue <> fact_revenue
