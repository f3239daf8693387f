WITH repairs AS (
    SELECT * FROM dead_letter_repairs
    QUALIFY repair_id = max(repair_id) OVER (PARTITION BY topic, partition_no, log_offset)
),
tried AS (
    SELECT topic, partition_no, log_offset, repair_id, reason, verdict, id, op, _version,
           if(source_table = 'inventory_events', 0, _version) AS change
    FROM dead_messages
    LEFT JOIN (SELECT * FROM judged_repairs SEMI JOIN repairs USING (repair_id))
        USING (topic, partition_no, log_offset)
),
outcomes AS (
    SELECT *, CASE
        WHEN repair_id IS NULL THEN 'unrepaired'
        WHEN verdict = 'skipped' THEN 'skipped'
        WHEN verdict <> 'usable' THEN 'dead'
        WHEN 1 < row_number() OVER (
            PARTITION BY topic, verdict, id, change ORDER BY log_offset, partition_no)
        OR EXISTS (
            SELECT * FROM accepted_messages AS a WHERE a.topic = t.topic AND a.id = t.id
                AND t.change IN (0, a._version)) THEN 'duplicate'
        ELSE 'ingested' END AS outcome
    FROM tried AS t
)
SELECT topic, partition_no, log_offset, repair_id, outcome,
       CASE outcome WHEN 'unrepaired' THEN reason WHEN 'dead' THEN verdict END AS reason,
       if(verdict = 'usable', id, NULL) AS id, if(verdict = 'usable', op, NULL) AS op,
       if(verdict = 'usable', _version, NULL) AS _version
FROM outcomes
