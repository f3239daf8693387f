SELECT *, count(*) OVER (PARTITION BY id) - 1 AS rows_removed
FROM product_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC)
