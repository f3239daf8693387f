SELECT topic, source_table AS target_table, count(*) AS messages, count(source_table) AS routed,
       coalesce(sum(strlen(l.message)), 0)::BIGINT AS message_bytes
FROM (SELECT DISTINCT * FROM change_log) AS l
LEFT JOIN log_messages USING (topic, partition_no, log_offset)
GROUP BY ALL
