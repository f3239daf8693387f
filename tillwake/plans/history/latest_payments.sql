SELECT * FROM payment_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
