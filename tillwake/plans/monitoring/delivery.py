"""Message delivery monitoring: dead letters, duplicates, ordering, latency and consumer lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.functions.times import to_calendar_date, millis_between, to_epoch_millis
from tillwake.operators import envelopes
from tillwake.operators.running import SkewAwareWindow, max_before
from tillwake.session import truncate_lineage
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import (
    LOG_SORT_KEY,
    read_messages,
    read_committed_offsets,
)
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.ingest import DEAD_LETTERS
from tillwake.streaming.progress import BATCH_END_OFFSETS, furthest

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def consumer_lag(
    spark: SparkSession, data_dir: str, *, ingest_dir: str | None = None
) -> DataFrame:
    """Report consumer lag per topic and partition.

    Offsets come from ``consumer_commits``, or from the full ingest that writes to ``ingest_dir``.
    Offsets have gaps, so the backlog is a message count rather than an offset difference.
    """
    messages = read_messages(spark, data_dir, SOURCES)
    if ingest_dir:
        offsets = furthest(Warehouse.open(spark, ingest_dir).read(BATCH_END_OFFSETS))
    else:
        offsets = read_committed_offsets(spark, data_dir, SOURCES)
    offsets = offsets.withColumnsRenamed(
        {"committed_offset": "current_offset", "committed_at": "last_commit_at"}
    )
    is_consumed = F.coalesce(
        F.col("log_offset") < F.col("current_offset"), F.lit(False)
    )
    return (
        messages.select("log_offset", "partition_no", "topic", "appended_at")
        .distinct()
        .join(F.broadcast(offsets), ["topic", "partition_no"], "left")
        .groupBy("topic", "partition_no", "current_offset", "last_commit_at")
        .agg(
            F.max("log_offset").alias("end_offset"),
            F.count_if(is_consumed).alias("messages_read"),
            F.count_if(~is_consumed).alias("backlog"),
            F.min(F.when(~is_consumed, F.col("appended_at"))).alias("oldest_unread_at"),
        )
    )


def recent_errors(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the ``n`` most recent dead letters with their failure reason and full payload.

    If ``data_dir`` is an ingest output directory, read its stored dead letters instead of the log.
    """
    newest_first = [
        F.desc("appended_at"),
        F.desc("log_offset"),
        "topic",
        "partition_no",
    ]
    return (
        _read_dead_letters(spark, data_dir).distinct().orderBy(*newest_first).limit(n)
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per topic, day and reason, with first and last arrival times.

    Unlike ``recent_errors``, this shows when a failure started and whether it is ongoing. It also
    accepts an ingest output directory.
    """
    dead_letters = _read_dead_letters(spark, data_dir).drop("message").distinct()
    return dead_letters.groupBy(
        "topic", to_calendar_date("appended_at").alias("day"), "reason"
    ).agg(
        F.count("*").alias("messages"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every message in each topic as dead-lettered, skipped, redelivered or accepted.

    Also count accepted changes that arrived after a higher version of the same row, and those
    that had no LSN and were versioned by capture time.
    """
    message_groups = truncate_lineage(
        _group_duplicate_messages(read_messages(spark, data_dir, SOURCES))
    )
    version = F.col("_version")
    with_running_max = SkewAwareWindow.over(
        message_groups, ["id", "topic"], LOG_SORT_KEY
    ).scan(message_groups, highest_before=max_before(version))

    def count_messages(condition: Column) -> Column:
        return total(F.when(condition, F.col("messages")))

    is_usable = envelopes.is_usable()
    return with_running_max.groupBy("topic").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("messages").alias("messages"),
        count_messages(envelopes.is_dead()).alias("dead"),
        count_messages(F.col("verdict") == envelopes.SKIPPED).alias("skipped"),
        (count_messages(is_usable) - F.count_if(is_usable)).alias("redelivered"),
        F.count_if(is_usable).alias("accepted"),
        F.count_if(is_usable & (F.col("highest_before") > version)).alias(
            "out_of_order"
        ),
        F.count_if(is_usable & ~version.eqNullSafe(F.col("lsn"))).alias(
            "fallback_versions"
        ),
    )


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of capture-to-arrival latency per topic and day."""
    delay = to_epoch_millis("appended_at") - F.col("ts_ms")
    with_delay = (
        _read_accepted_changes(spark, data_dir)
        .filter(F.col("ts_ms") > 0)
        .withColumn("delay", delay)
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return with_delay.groupBy(
        "topic", to_calendar_date("appended_at").alias("day")
    ).agg(
        F.count("*").alias("changes"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
        F.max("delay").alias("max_ms"),
    )


def transaction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each source transaction remained partially delivered.

    Topics are independent, so a consumer can see an order before its payment. Snapshot reads
    are excluded because they are not part of a real transaction.
    """
    changes = (
        _read_accepted_changes(spark, data_dir)
        .filter(F.col("op") != "r")
        .dropna(subset="tx_id")
    )
    topic_count = sum(
        F.max((F.col("topic") == source.topic).cast("int")) for source in SOURCES
    )
    first_arrival = F.min("appended_at")
    last_arrival = F.max("appended_at")
    return changes.groupBy("tx_id").agg(
        F.count("*").alias("changes"),
        topic_count.alias("topics"),
        first_arrival.alias("first_arrival"),
        last_arrival.alias("last_arrival"),
        millis_between(first_arrival, last_arrival).alias("spread_ms"),
    )


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir)
    if warehouse.commit_number:
        return warehouse.read(DEAD_LETTERS)
    messages = read_messages(spark, data_dir, SOURCES)
    return envelopes.dead_letters(envelopes.decode_messages(messages, SOURCES))


def _read_accepted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.decode_accepted_changes(
        read_messages(spark, data_dir, SOURCES), SOURCES
    )


def _group_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count messages and log rows per change, grouping unusable messages by topic and verdict.

    The log position, ``_version`` and ``lsn`` come from the first message in each group.
    """
    is_usable = envelopes.is_usable()
    dedup_keys = ["id", "change_version", "topic", "verdict"]
    metadata_columns = [*LOG_SORT_KEY, "_version", "lsn"]
    return (
        envelopes.decode_messages(messages, SOURCES)
        .withColumn("id", F.when(is_usable, F.col("id")))
        .withColumn(
            "change_version", F.when(is_usable, envelopes.change_version(SOURCES))
        )
        .groupBy(*dedup_keys, *metadata_columns)
        .count()
        .groupBy(*dedup_keys)
        .agg(
            F.sum("count").alias("log_rows"),
            F.count("*").alias("messages"),
            F.min(F.struct(*metadata_columns)).alias("first"),
        )
        .select("id", "topic", "verdict", "log_rows", "messages", "first.*")
    )
