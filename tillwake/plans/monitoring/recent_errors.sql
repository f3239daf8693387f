SELECT * FROM dead_messages
ORDER BY appended_at DESC, log_offset DESC, topic, partition_no
LIMIT 20
