SELECT tx_id, count(*) AS changes, count(DISTINCT topic)::INT AS topics,
       min(appended_at) AS first_arrival, max(appended_at) AS last_arrival,
       (epoch_us(last_arrival) - epoch_us(first_arrival)) // 1000 AS spread_ms
FROM accepted_messages
WHERE op <> 'r' AND tx_id IS NOT NULL
GROUP BY tx_id
