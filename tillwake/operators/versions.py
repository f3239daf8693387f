"""State reconstruction from a versioned table, which holds one row per delivered change.

A key's latest row is its highest version, regardless of capture time. These operations need one
shuffle, preceded by a map-side reduction to a single row per key.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.times import timestamp_lit
from tillwake.operators.frames import first_per_group

# A key's latest row is the one that sorts highest on these columns.
PRECEDENCE_COLUMNS = ("_version", "is_deleted", "event_time")


def is_not_deleted() -> Column:
    """Return a predicate that excludes delete markers."""
    return F.col("is_deleted") == 0


def latest_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, including delete markers."""
    return first_per_group(
        versions, [key], [F.desc(name) for name in PRECEDENCE_COLUMNS]
    )


def get_current_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return the current snapshot of the source table.

    Deletes are filtered after selecting the latest rows; filtering first would restore deleted keys.
    """
    return latest_rows(versions, key).filter(is_not_deleted())


def last_known_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return each key's latest non-delete row, even if later deleted. Delete markers may be blank."""
    return latest_rows(versions.filter(is_not_deleted()), key)


def get_earliest_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return the earliest non-delete row for each key."""
    return first_per_group(versions.filter(is_not_deleted()), [key], PRECEDENCE_COLUMNS)


def get_rows_as_of(versions: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return the snapshot at ``as_of``, filtering by capture time and then ranking by version."""
    return get_current_rows(
        versions.filter(F.col("event_time") <= timestamp_lit(as_of)), key
    )


def deduplicate_changes(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate changes by key and version, keeping the earliest captured copy."""
    return first_per_group(versions, [key, "_version"], ["event_time"])


def latest_version_agg(*columns: str, among: Column | None = None) -> Column:
    """Build an aggregate that returns the latest row's precedence and ``columns`` as a struct.

    This lets a job select the latest row and compute other per-key aggregates in one shuffle.
    """
    row = F.struct(*PRECEDENCE_COLUMNS, *columns)
    return F.max(row if among is None else F.when(among, row))


def compact_versions(versions: DataFrame, key: str) -> DataFrame:
    """Keep the latest row for each key, counting the discarded rows in ``rows_removed``.

    Delete markers are retained so that a late-arriving older version cannot restore the key.
    """
    non_key_cols = [name for name in versions.columns if name != key]
    value_cols = [name for name in non_key_cols if name not in PRECEDENCE_COLUMNS]
    compacted = versions.groupBy(key).agg(
        latest_version_agg(*value_cols).alias("row"),
        (F.count("*") - 1).alias("rows_removed"),
    )
    return compacted.select(
        key, *[f"row.{name}" for name in non_key_cols], "rows_removed"
    )


def expire_versions(versions: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Keep each key's latest row as of ``cutoff``, plus all distinct rows captured after it.

    ``rows_expired`` counts the rows discarded for each compacted row, and is 0 on later rows.
    """
    is_old = F.col("event_time") <= timestamp_lit(cutoff)
    compacted = compact_versions(versions.filter(is_old), key)
    recent = versions.filter(~is_old).distinct().withColumn("rows_expired", F.lit(0))
    return compacted.withColumnRenamed("rows_removed", "rows_expired").unionByName(
        recent
    )


def to_change_records(
    df: DataFrame, op: str, version: int, event_time: datetime
) -> DataFrame:
    """Convert rows to change records with the given operation, ready to append to their table."""
    return df.withColumns(
        {
            "_version": F.lit(version).cast("bigint"),
            "is_deleted": F.lit(int(op == "d")),
            "op": F.lit(op),
            "event_time": timestamp_lit(event_time),
        }
    )
