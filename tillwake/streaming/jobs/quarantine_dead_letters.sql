SELECT * FROM dead_messages
