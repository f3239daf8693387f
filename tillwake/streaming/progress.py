"""Ingest progress tracking, committed atomically with the output data."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.sources.change_log import COMMIT_COLUMNS, LOG_POSITION_KEY
from tillwake.sources.change_tables import POSITION_COLUMNS
from tillwake.sources.warehouse import Table, TableWrite, append
from tillwake.streaming.runner import BatchContext


def define_message_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a table with one row per message, laid out for ``BatchContext.unseen_messages``."""
    return Table(
        name,
        columns,
        sort_by=LOG_POSITION_KEY,
        timed_by="appended_at",
        ranged=("log_offset",),
    )


def furthest(offsets: DataFrame) -> DataFrame:
    """Return the maximum offset and timestamp for each topic partition."""
    max_columns = [
        F.max(name).alias(name) for name in ("committed_offset", "committed_at")
    ]
    return offsets.groupBy("topic", "partition_no").agg(*max_columns)


# The end offset and latest message append time per partition for each committed batch.
BATCH_END_OFFSETS = Table("batch_ends", COMMIT_COLUMNS, merge=furthest)

# Offsets have gaps and files arrive out of order, so every consumed position must be tracked.
READ_POSITIONS = define_message_table(
    "read_positions", {**POSITION_COLUMNS, "appended_at": ColumnType.TIME}
)


def append_batch_end_offsets(messages: DataFrame) -> TableWrite:
    """Return a write that appends the exclusive end offset of ``messages`` in each partition."""
    next_offsets = messages.select(
        "topic", "partition_no", F.col("log_offset") + 1, "appended_at"
    )
    return append(BATCH_END_OFFSETS, furthest(next_offsets.toDF(*COMMIT_COLUMNS)))


def record_progress(messages: DataFrame, batch: BatchContext) -> Iterator[TableWrite]:
    """Yield writes that record each message's log position once, plus the batch's end offsets."""
    positions = messages.select(*READ_POSITIONS.columns).distinct()
    yield append(READ_POSITIONS, batch.unseen_messages(READ_POSITIONS, positions))
    yield append_batch_end_offsets(messages)
