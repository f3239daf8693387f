SELECT topic, partition_no, log_offset, id, op, _version
FROM accepted_messages LEFT JOIN resume_points USING (topic, partition_no)
WHERE committed_offset IS NULL OR log_offset >= committed_offset
