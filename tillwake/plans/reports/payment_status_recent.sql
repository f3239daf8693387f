SELECT * FROM payment_hours ORDER BY hour DESC, status NULLS LAST LIMIT 20
