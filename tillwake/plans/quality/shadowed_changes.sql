WITH winners AS (
    SELECT * FROM accepted_messages
    QUALIFY _version = max(_version) OVER (PARTITION BY topic, id)
),
highest_with_position AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY topic, id) AS last_captured
    FROM accepted_messages WHERE lsn > 0
    QUALIFY lsn = max(lsn) OVER (PARTITION BY topic, id)
)
SELECT topic, id, w._version AS stuck_version, h._version AS hidden_version, h.op AS hidden_op,
       last_captured - w.ts_ms AS behind_ms
FROM winners AS w JOIN highest_with_position AS h USING (topic, id)
WHERE w._version > h._version AND last_captured > w.ts_ms
