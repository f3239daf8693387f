SELECT topic, appended_at::DATE AS day, reason, count(*) AS messages,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM dead_messages
GROUP BY ALL
