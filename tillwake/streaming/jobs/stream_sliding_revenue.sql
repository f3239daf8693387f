SELECT window_minutes, date_trunc('minute', created_at) + to_minutes(ahead) AS window_end,
       count(*) AS orders, sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM accepted_messages,
     (VALUES (5), (15), (60)) AS lengths(window_minutes),
     generate_series(1, window_minutes) AS steps(ahead)
WHERE source_table = 'orders' AND is_deleted = 0 AND status = 'paid'
GROUP BY ALL
