"""Burst detection using sliding-window counts and sessionization."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwake.functions.times import millis_between, timestamp_lit
from tillwake.operators.running import SkewAwareWindow, sum_before
from tillwake.session import truncate_lineage


def add_trailing_counts(
    events: DataFrame, key: str, time_col: str, event_id_col: str, duration: timedelta
) -> DataFrame:
    """Add ``in_window``: the key's event count over the trailing ``duration``, bounds inclusive.

    Uses a sweep line: each event is exploded into enter, query and leave steps, and a running sum
    over the steps gives the count. This takes linear time however many events share a window.
    """
    step = F.col("_step")
    enter, query, leave = -1, 0, 1
    steps_df = events.withColumn("_step", F.explode(F.lit([enter, query, leave])))
    step_time = F.when(step == leave, F.col(time_col) + duration).otherwise(
        F.col(time_col)
    )
    steps_df = truncate_lineage(steps_df.withColumn("_at", step_time))
    skew_window = SkewAwareWindow.over(steps_df, [key], ["_at", "_step", event_id_col])
    counts_df = skew_window.scan(steps_df, in_window=sum_before(-step))
    return counts_df.filter(step == query).select(*events.columns, "in_window")


def time_bucket(time_col: str, gap: timedelta) -> Column:
    """Return the index of the ``gap``-wide time bucket that contains ``time_col``.

    A session ends after more than ``gap`` of inactivity, so events in the same bucket always share
    a session, and a session spans consecutive buckets.
    """
    elapsed_ms = millis_between(timestamp_lit(datetime.min), F.col(time_col))
    return F.floor(elapsed_ms / (gap // timedelta(milliseconds=1)))


def aggregate_time_buckets(
    events: DataFrame, key: str, time_col: str, amount_col: str
) -> DataFrame:
    """Aggregate events by key and time bucket (the ``stretch`` column).

    Returns the ``first`` and ``last`` event times, the ``events`` count and the total ``amount``.
    """
    return events.groupBy("stretch", key).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
        F.sum(amount_col).alias("amount"),
    )


def sessionize_buckets(buckets: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add ``run_start`` and ``run_end``, the first and last bucket of each bucket's session.

    Each window partition holds only one row per bucket, even for a hot key.
    """
    window = Window.partitionBy(key).orderBy("stretch")
    continues_session = F.col("first") <= F.lag("last").over(window) + gap
    return (
        buckets.withColumn(
            "run_start", F.when(continues_session, None).otherwise(F.col("stretch"))
        )
        .withColumn("run_start", F.max("run_start").over(window))
        .withColumn(
            "run_end", F.max("stretch").over(Window.partitionBy(key, "run_start"))
        )
    )


def aggregate_sessions(buckets: DataFrame, key: str) -> DataFrame:
    """Roll up the ``aggregate_time_buckets`` metrics to one row per key and session."""
    sessions_df = buckets.groupBy(key, "run_start").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.sum("amount").alias("amount"),
    )
    return sessions_df.drop("run_start")
