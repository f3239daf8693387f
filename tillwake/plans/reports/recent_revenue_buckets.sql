SELECT * FROM revenue_minutes ORDER BY minute DESC LIMIT 15
