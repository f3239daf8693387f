"""Serialization of stored change records and table exports as CDC messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.times import timestamp_lit, to_epoch_millis
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.running import SkewAwareWindow, sum_before

# Sentinel for snapshot messages, which do not belong to a real log partition.
SNAPSHOT_PARTITION = -1

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def encode_changes(changes: DataFrame, source: SourceTable) -> DataFrame:
    """Add ``topic``, ``message_key``, ``message`` and ``appended_at`` to a source's changes.

    Money is serialized as a string so consumers do not parse it as a float. Null fields are written
    explicitly.
    """
    key = F.col(source.key).alias("id")
    row_image = F.struct(
        key,
        *[
            _serialize_column(name, data_type)
            for name, data_type in source.columns.items()
        ]
    )
    is_delete = F.col("is_deleted") == 1
    payload = F.struct(
        F.when(is_delete, row_image).alias("before"),
        F.when(~is_delete, row_image).alias("after"),
        "op",
        to_epoch_millis("event_time").alias("ts_ms"),
        F.struct(
            F.col("_version").alias("lsn"), F.lit(source.name).alias("table")
        ).alias("source"),
    )
    return changes.withColumns(
        {
            "topic": F.lit(source.topic),
            "message_key": F.to_json(F.struct(key)),
            "message": F.to_json(
                F.struct(payload.alias("payload")), _JSON_WRITE_OPTIONS
            ),
            "appended_at": F.col("event_time"),
        }
    )


def assign_log_positions(
    changes: DataFrame, key: str, n_partitions: int, sampling_df: DataFrame
) -> DataFrame:
    """Add ``partition_no`` and ``log_offset``, hash-partitioning by key and ordering by version.

    ``sampling_df`` should be cheap to sample and have roughly the keys and versions of ``changes``.
    """
    partition_no = F.pmod(F.hash(key), F.lit(n_partitions))
    skew_window = SkewAwareWindow.over(
        sampling_df.withColumn("partition_no", partition_no),
        ["partition_no"],
        ["_version", key],
    )
    partitioned_df = changes.withColumn("partition_no", partition_no)
    with_offsets_df = skew_window.scan(partitioned_df, log_offset=sum_before(F.lit(1)))
    return with_offsets_df.select(*partitioned_df.columns, "log_offset")


def build_snapshot_messages(
    export: DataFrame, source: SourceTable, snapshot_time: datetime, lsn: int
) -> DataFrame:
    """Build one snapshot-read message per row of a table export, all at log position ``lsn``."""
    changes = export.withColumnRenamed("id", source.key).withColumns(
        {
            "_version": F.lit(lsn).cast("bigint"),
            "is_deleted": F.lit(0),
            "op": F.lit("r"),
            "event_time": timestamp_lit(snapshot_time),
        }
    )
    return encode_changes(changes, source).select(
        "topic",
        F.lit(SNAPSHOT_PARTITION).alias("partition_no"),
        F.col(source.key).alias("log_offset"),
        "message_key",
        "message",
        "appended_at",
    )


def _serialize_column(name: str, data_type: ColumnType) -> Column:
    return (
        F.col(name).cast("string").alias(name)
        if data_type is ColumnType.MONEY
        else F.col(name)
    )
