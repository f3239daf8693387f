WITH failures AS (
    SELECT o.customer_id, p.created_at, p.amount,
           p.created_at - lag(p.created_at) OVER (PARTITION BY o.customer_id ORDER BY p.created_at)
               AS pause
    FROM logged_last_known AS p JOIN logged_last_known AS o ON o.id = p.order_id
    WHERE p.source_table = 'payments' AND o.source_table = 'orders'
        AND p.status = 'failed' AND o.customer_id <> 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY customer_id ORDER BY created_at) AS run
    FROM failures
)
SELECT customer_id, min(created_at) AS first_failed, max(created_at) AS last_failed,
       count(*) AS failed_payments, sum(amount)::DECIMAL(18, 2) AS amount
FROM numbered
GROUP BY customer_id, run
HAVING count(*) >= 5
