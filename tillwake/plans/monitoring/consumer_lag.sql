SELECT topic, partition_no, committed_offset AS current_offset, committed_at AS last_commit_at,
       max(log_offset) AS end_offset,
       count(*) FILTER (log_offset < committed_offset) AS messages_read,
       count(*) - messages_read AS backlog,
       min(appended_at) FILTER (committed_offset IS NULL OR log_offset >= committed_offset)
           AS oldest_unread_at
FROM log_messages LEFT JOIN resume_points USING (topic, partition_no)
GROUP BY topic, partition_no, committed_offset, committed_at
