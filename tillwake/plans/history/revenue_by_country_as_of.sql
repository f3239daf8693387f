WITH located AS (
    SELECT o.created_at, o.total_amount, CASE WHEN c.is_deleted = 0 THEN c.country END AS country
    FROM orders_now AS o
    LEFT JOIN customer_versions AS c ON c.id = o.customer_id AND c.event_time <= o.created_at
    WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY c._version DESC, c.is_deleted DESC, c.event_time DESC)
)
SELECT date_trunc('month', created_at)::DATE AS month, country, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM located
GROUP BY ALL
