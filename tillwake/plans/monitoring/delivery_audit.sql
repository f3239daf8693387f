WITH arrivals AS (
    SELECT topic, lsn, _version < max(_version) OVER (
        PARTITION BY topic, id ORDER BY log_offset, partition_no) AS was_overtaken
    FROM accepted_messages
),
changes AS (
    SELECT topic, count(*) AS accepted, count(*) FILTER (was_overtaken) AS out_of_order,
           count(*) FILTER (coalesce(lsn, 0) <= 0) AS fallback_versions
    FROM arrivals GROUP BY topic
),
verdicts AS (
    SELECT topic, count(*) AS messages, count(*) FILTER (verdict = 'skipped') AS skipped,
           count(*) FILTER (verdict = 'usable') AS usable
    FROM judged_messages GROUP BY topic
)
SELECT topic, (SELECT count(*) FROM change_log AS l WHERE l.topic = v.topic) AS log_rows,
       messages, messages - skipped - usable AS dead, skipped,
       usable - coalesce(accepted, 0) AS redelivered, coalesce(accepted, 0) AS accepted,
       coalesce(out_of_order, 0) AS out_of_order,
       coalesce(fallback_versions, 0) AS fallback_versions
FROM verdicts AS v LEFT JOIN changes USING (topic)
