WITH states AS (
    SELECT day::DATE AS day, status, total_amount
    FROM generate_series(DATE '2023-11-20', DATE '2024-02-01', INTERVAL 1 DAY) AS days(day)
    JOIN order_versions ON event_time::DATE <= day
    QUALIFY is_deleted = 0 AND 1 = row_number() OVER (
        PARTITION BY day, order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
)
SELECT day, status, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount
FROM states
GROUP BY ALL
