SELECT if(source_table IN ('customers', 'products'), 'dim_', 'fact_') || source_table AS table_name,
       id, _version, is_deleted,
       CASE source_table WHEN 'customers' THEN email WHEN 'products' THEN name
            WHEN 'order_items' THEN NULL ELSE status END AS label,
       CASE source_table WHEN 'products' THEN price WHEN 'orders' THEN total_amount
            WHEN 'order_items' THEN quantity * unit_price
            WHEN 'payments' THEN amount END::DECIMAL(18, 2) AS amount,
       compacted_version
FROM accepted_messages
LEFT JOIN (
    SELECT topic, id, max(_version) AS compacted_version
    FROM judged_messages WHERE verdict = 'usable' AND appended_at < '2024-02-20' GROUP BY ALL
) USING (topic, id)
WHERE source_table <> 'inventory_events'
QUALIFY _version = max(_version) OVER (PARTITION BY topic, id)
