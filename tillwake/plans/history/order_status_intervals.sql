WITH states AS (
    SELECT DISTINCT order_id, event_time,
           arg_max({'present': is_deleted = 0, 'value': CASE WHEN is_deleted = 0 THEN status END},
                   (_version, is_deleted, event_time))
               OVER (PARTITION BY order_id ORDER BY event_time) AS state
    FROM order_versions
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY event_time)
),
periods AS (
    SELECT order_id, event_time AS valid_from,
           lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to,
           state.value AS status
    FROM turns
    QUALIFY state.present
)
SELECT * FROM periods
