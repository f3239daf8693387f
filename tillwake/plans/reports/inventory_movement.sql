SELECT name AS product,
       coalesce(sum(change_qty) FILTER (reason = 'sale'), 0)::BIGINT AS sold,
       coalesce(sum(change_qty) FILTER (reason = 'restock'), 0)::BIGINT AS restocked,
       coalesce(sum(change_qty), 0)::BIGINT AS net_change
FROM ledger_events AS e JOIN products_last_known AS p ON p.id = e.product_id
WHERE e.created_at::DATE = '2024-02-01'
GROUP BY ALL
ORDER BY sold, product NULLS LAST
LIMIT 20
