SELECT topic, partition_no, log_offset, op, id,
       json_type(envelope, '$.before') IS NOT DISTINCT FROM 'OBJECT' AS has_before,
       json_type(envelope, '$.after') IS NOT DISTINCT FROM 'OBJECT' AS has_after,
       ts_ms, lsn, tx_id, _version, is_deleted
FROM message_headers
WHERE op <> ''
