SELECT hour,
       coalesce(sum(payment_count) FILTER (status = 'success'), 0)::BIGINT AS success,
       coalesce(sum(payment_count) FILTER (status = 'failed'), 0)::BIGINT AS failed,
       round_even(10000 * success / nullif(success + failed, 0), 0) / 100 AS success_rate_pct
FROM payment_hours
GROUP BY hour
ORDER BY hour DESC
LIMIT 24
