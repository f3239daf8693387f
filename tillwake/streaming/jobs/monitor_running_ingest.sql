WITH seen AS (
    SELECT *, run = 2 OR appended_at < '2024-02-20' AS is_read,
           is_read AND verdict NOT IN ('usable', 'skipped') AS is_dead
    FROM (SELECT *, unnest([1, 2]) AS run FROM judged_messages)
),
last_errors AS (
    SELECT run, topic, partition_no, appended_at AS last_error_at, verdict AS last_error_reason,
           message AS last_error_message
    FROM seen WHERE is_dead
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, topic, partition_no ORDER BY appended_at DESC, log_offset DESC)
),
progress AS (
    SELECT run, topic, partition_no, max(log_offset + 1) FILTER (is_read) AS current_offset,
           count(*) FILTER (is_read) AS messages_read,
           max(appended_at) FILTER (is_read) AS last_message_at,
           count(*) FILTER (NOT is_read) AS backlog, count(*) FILTER (is_dead) AS dead_messages
    FROM seen GROUP BY ALL
)
SELECT * FROM progress LEFT JOIN last_errors USING (run, topic, partition_no)
