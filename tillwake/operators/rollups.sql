-- Terms for the DuckDB checks: the add-only rollups of the stored tables.

revenue_minutes AS (
    SELECT date_trunc('minute', created_at) AS minute, count(*) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM order_changes
    WHERE is_deleted = 0 AND status = 'paid' AND created_at IS NOT NULL
    GROUP BY ALL
),
payment_hours AS (
    SELECT date_trunc('hour', created_at) AS hour, status, count(*) AS payment_count,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
    FROM payment_changes
    WHERE is_deleted = 0 AND created_at IS NOT NULL
    GROUP BY ALL
)
