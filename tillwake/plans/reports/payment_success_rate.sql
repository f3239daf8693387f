SELECT round_even(10000 * count(*) FILTER (status = 'success') / nullif(count(*), 0), 0) / 100
           AS success_rate_pct
FROM payment_changes
WHERE is_deleted = 0 AND status IN ('success', 'failed') AND created_at >= '2024-01-31 12:00:00'
