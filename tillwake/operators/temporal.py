"""Temporal queries over versioned tables.

A key's state at a point in time is its highest version captured by then. A version captured after
a higher one therefore never takes effect, and a delete makes the key absent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.functions.times import to_calendar_date
from tillwake.operators.frames import union_by_name
from tillwake.operators.running import (
    SkewAwareWindow,
    last_before,
    max_before,
    next_value,
)
from tillwake.operators.versions import deduplicate_changes, latest_version_agg
from tillwake.session import truncate_lineage


def build_validity_intervals(versions: DataFrame, key: str, column: str) -> DataFrame:
    """Build the maximal intervals in which each key existed with one ``column`` value (SCD type 2).

    Returns the key, ``valid_from`` (inclusive), ``valid_to`` (exclusive, null for an open
    interval), ``column`` and ``previous``, its value in the key's preceding interval.
    """
    window = SkewAwareWindow.over(versions, [key], ["event_time"])
    state, prev_state = F.col("state"), F.col("held")
    states = _latest_state_per_timestamp(window.colocate(versions), key, column)
    with_prev = window.scan(states, held=max_before(state))
    value = _wrap_live_value(state, column)
    prev_value = _wrap_live_value(prev_state, column)
    transitions = with_prev.filter(
        _supersedes(state, prev_state) & ~value.eqNullSafe(prev_value)
    )
    intervals = window.scan(
        transitions,
        valid_to=next_value(F.col("event_time")),
        previous=last_before(value),
    )
    return intervals.filter(value.isNotNull()).select(
        key,
        F.col("event_time").alias("valid_from"),
        "valid_to",
        state[column].alias(column),
        F.col("previous.value").alias("previous"),
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_key: str,
    foreign_key: str,
    at: str,
    key: str,
    column: str,
) -> DataFrame:
    """Add to each fact the value of ``column`` for its ``foreign_key`` as of timestamp ``at``.

    The value is null if the key did not exist then. Facts and versions are unioned and windowed
    per key instead of joined, so the cost scales with the sum of their sizes, not the product.
    """
    states = _latest_state_per_timestamp(versions, key, column).toDF(
        "_key", "_time", "_state"
    )
    keyed_facts = facts.withColumns({"_key": F.col(foreign_key), "_time": F.col(at)})
    combined = truncate_lineage(union_by_name([keyed_facts, states]))
    # Versions have a null fact key, so they sort before facts with the same timestamp.
    window = SkewAwareWindow.over(combined, ["_key"], ["_time", fact_key])
    matched = window.scan(combined, _held=max_before(F.col("_state")))
    value = _wrap_live_value(F.col("_held"), column).value.alias(column)
    return matched.filter(F.col(fact_key).isNotNull()).select(*facts.columns, value)


def label_transitions(
    versions: DataFrame, key: str, label: Column, start: str
) -> DataFrame:
    """Return the key and its label ``before`` and ``after`` each change, sequenced by version."""
    window = SkewAwareWindow.over(versions, [key], ["_version"])
    changes = deduplicate_changes(window.colocate(versions), key)
    labelled = changes.select(key, "_version", label.alias("after"))
    transitions = window.scan(labelled, previous=last_before(F.struct("after")))
    before = F.when(F.col("previous").isNull(), start).otherwise(
        F.col("previous.after")
    )
    return transitions.select(key, before.alias("before"), "after")


def daily_totals(
    versions: DataFrame,
    key: str,
    group_col: str,
    amount_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the end-of-day count of live ``keys`` and total ``amount`` per ``day`` and group.

    Instead of expanding keys to one row per day, each change is subtracted from the key's old
    group and added to its new one, and only the net deltas are accumulated. No window partition
    has more than one row per report day.
    """
    day = F.greatest(to_calendar_date("event_time"), F.lit(first_day)).alias("day")
    latest_per_day = (
        versions.filter(to_calendar_date("event_time") <= last_day)
        .groupBy(key, day)
        .agg(latest_version_agg(group_col, amount_col).alias("state"))
    )
    earlier_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    net_deltas = (
        latest_per_day.withColumn("held", F.max("state").over(earlier_days))
        .filter(_supersedes(F.col("state"), F.col("held")))
        .selectExpr("day", "stack(2, 1, state, -1, held) AS (sign, moved)")
        .filter(F.col("moved.is_deleted") == 0)
        .groupBy("day", F.col(f"moved.{group_col}").alias(group_col))
        .agg(
            F.sum("sign").alias("keys"),
            total(F.col("sign") * F.col(f"moved.{amount_col}")).alias("amount"),
        )
    )
    by_day = Window.partitionBy(group_col).orderBy("day")
    valid_through = F.coalesce(
        F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day)
    )
    running_totals = net_deltas.select(
        F.sequence("day", valid_through).alias("days"),
        group_col,
        F.sum("keys").over(by_day).alias("keys"),
        F.sum("amount").over(by_day).alias("amount"),
    )
    non_empty = running_totals.filter(F.col("keys") > 0)
    return non_empty.select(F.explode("days").alias("day"), group_col, "keys", "amount")


def _latest_state_per_timestamp(
    versions: DataFrame, key: str, column: str
) -> DataFrame:
    return versions.groupBy(key, "event_time").agg(
        latest_version_agg(column).alias("state")
    )


def _supersedes(state: Column, prev_state: Column) -> Column:
    return prev_state.isNull() | (state > prev_state)


def _wrap_live_value(state: Column, column: str) -> Column:
    """Wrap the value in a struct to distinguish a live key with a null value from an absent key."""
    return F.when(state.is_deleted == 0, F.struct(state[column].alias("value")))
