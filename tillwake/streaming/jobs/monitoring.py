"""Progress, lag and error monitoring for the full ingest, using metadata stored with each batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import is_at_or_after
from tillwake.operators.frames import first_per_group, union_by_name
from tillwake.shop.defaults import INGEST_PAUSED_AT
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import LOG_POSITION_KEY, read_messages
from tillwake.sources.warehouse import Table, Warehouse
from tillwake.streaming.ingest import DEAD_LETTERS
from tillwake.streaming.jobs.loading import FULL_INGEST
from tillwake.streaming.progress import READ_POSITIONS

_PARTITION_KEY = ["topic", "partition_no"]


def monitor_running_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_at: datetime = INGEST_PAUSED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest in two runs split at ``pause_at``, and report partition status after each run."""
    paused_warehouse, final_warehouse = FULL_INGEST.in_two_runs(
        spark, data_dir, out_dir, pause_at
    )
    change_log = read_messages(spark, data_dir, SOURCES)
    reports = [
        partition_status(paused_warehouse, change_log, until=pause_at),
        partition_status(final_warehouse, change_log),
    ]
    return union_by_name(
        report.select(F.lit(run).alias("run"), "*")
        for run, report in enumerate(reports, 1)
    )


def partition_status(
    warehouse: Warehouse, change_log: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Return the read progress, backlog in ``change_log`` and latest dead letter per partition.

    Only the log's position columns are read, so this is safe to call while an ingest is running.
    If ``until`` is set, messages appended at or after that time count as unread.
    """

    def read_before_cutoff(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df if until is None else df.filter(~is_at_or_after("appended_at", until))

    dead_letters = read_before_cutoff(DEAD_LETTERS)
    is_read = F.col("read_at").isNotNull()
    progress = (
        union_by_name(
            [
                change_log.select(*LOG_POSITION_KEY),
                read_before_cutoff(READ_POSITIONS),
                dead_letters.select(*LOG_POSITION_KEY, "reason"),
            ]
        )
        .groupBy(*LOG_POSITION_KEY)
        .agg(F.max("appended_at").alias("read_at"), F.count("reason").alias("deaths"))
        .groupBy(*_PARTITION_KEY)
        .agg(
            (F.max(F.when(is_read, F.col("log_offset"))) + 1).alias("current_offset"),
            F.count_if(is_read).alias("messages_read"),
            F.max("read_at").alias("last_message_at"),
            F.count_if(~is_read).alias("backlog"),
            F.sum("deaths").alias("dead_messages"),
        )
    )
    latest_dead_letters = first_per_group(
        dead_letters, _PARTITION_KEY, [F.desc("appended_at"), F.desc("log_offset")]
    )
    last_errors = latest_dead_letters.selectExpr(
        *_PARTITION_KEY,
        "appended_at AS last_error_at",
        "reason AS last_error_reason",
        "message AS last_error_message",
    )
    return progress.join(last_errors, _PARTITION_KEY, "left")
