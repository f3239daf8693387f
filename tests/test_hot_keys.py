"""Tests that skew-aware operators match reference implementations and balance partitions."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil
from random import Random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.builders import timestamp_at
from tests.support import (
    STATIC_SHUFFLE_CONF,
    assert_same_rows,
    max_partition_share,
    to_tuples,
)
from tillwake.operators import bursts, running
from tillwake.operators.balances import compute_floored_balances
from tillwake.operators.quantiles import group_quantiles, overall_quantiles
from tillwake.operators.running import SkewAwareWindow
from tillwake.operators.skew import salted_lookup_join
from tillwake.session import configured

HALF_HOUR = timedelta(minutes=30)


def create_df(spark, rows, *column_names):
    table = pa.table(list(zip(*rows, strict=True)), names=column_names)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


@pytest.fixture
def lopsided(spark):
    """Return skewed rows with a constant time: a third have key 7 and a third a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(60_000).select("id", key.alias("key"), F.lit(0).alias("time"))


@pytest.fixture
def events():
    """Return events on or just after 15-minute boundaries, so many are exactly 30 minutes apart."""
    rng = Random(3)
    timestamps = [
        timestamp_at("00:00") + timedelta(minutes=15 * rng.randrange(90))
        for _ in range(150)
    ]
    jittered = [ts + timedelta(microseconds=rng.choice((0, 0, 1))) for ts in timestamps]
    return [(n, rng.choice((1, 1, 1, 2, 3)), ts) for n, ts in enumerate(jittered)]


@pytest.mark.usefixtures("whole_and_sliced")
def test_running_aggregates_match_python_reference(spark):
    rng = Random(5)
    rows = [
        (
            rng.choice((1, 1, 1, None, None, n)),
            n,
            rng.choice((None, None, *range(-2, 3))),
        )
        for n in range(400)
    ]
    expected = []
    for key, n, _ in rows:
        key_rows = [(m, value) for other_key, m, value in rows if other_key == key]
        preceding = [value for m, value in key_rows if m < n and value is not None]
        extremes = max(preceding, default=None), min(preceding, default=None)
        following = min((m for m, _ in key_rows if m > n), default=None)
        lag_and_lead = preceding[-1] if preceding else None, following
        expected.append(
            (n, sum(preceding), *extremes, *lag_and_lead, sum(m for m, _ in key_rows))
        )

    df = create_df(spark, rows, "key", "n", "value")
    value = F.col("value")
    aggregates = {
        "sum": running.sum_before(value),
        "max": running.max_before(value),
        "min": running.min_before(value),
        "last": running.last_before(value),
        "next": running.next_value(F.col("n")),
        "all": running.sum_overall(F.col("n")),
    }
    result_df = SkewAwareWindow.over(df, ["key"], ["n"]).scan(df, **aggregates)
    assert_same_rows(result_df.select("n", *aggregates), expected)


@pytest.mark.usefixtures("tiny_slices")
def test_split_points_from_unrelated_rows_still_give_exact_results(spark):
    df = spark.range(300).withColumn("key", F.col("id") % 2)
    unrelated_df = spark.range(250, 900).withColumn("key", F.lit(1).cast("bigint"))
    window = SkewAwareWindow.over(unrelated_df, ["key"], ["id"])
    counts_df = window.scan(df, before=running.sum_before(F.lit(1)))
    assert_same_rows(
        counts_df.select("id", "before"), [(n, n // 2) for n in range(300)]
    )


@pytest.mark.usefixtures("tiny_slices")
def test_window_scan_splits_hot_keys_across_partitions(spark, lopsided):
    with configured(spark, STATIC_SHUFFLE_CONF):
        running_count = running.sum_before(F.lit(1))
        unsplit_df = SkewAwareWindow(["key"], ["time", "id"]).scan(
            lopsided, before=running_count
        )
        split_df = SkewAwareWindow.over(lopsided, ["key"], ["time", "id"]).scan(
            lopsided, before=running_count
        )
        assert max_partition_share(unsplit_df) > 0.33
        assert max_partition_share(split_df) < 0.1


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, lopsided, how):
    dimension_df = spark.range(0, 60_000, 7).selectExpr("id AS key", "id * 2 AS label")
    with configured(spark, STATIC_SHUFFLE_CONF):
        unsalted_df = lopsided.join(dimension_df, "key", how)
        salted_df = salted_lookup_join(
            lopsided, dimension_df, ["key"], spread_by=["id"], how=how
        )
        assert max_partition_share(unsalted_df) > 0.33
        assert max_partition_share(salted_df) < 0.15
        assert_same_rows(salted_df, unsalted_df)


@pytest.mark.usefixtures("tiny_slices")
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@example(changes=[2, -3, 5])
@example(changes=[2**31 - 1, 2**31 - 1, -(2**31)] * 4)
@given(changes=strategies.lists(strategies.integers(-9, 9), min_size=20, max_size=80))
def test_floored_balances_match_python_reference(spark, changes):
    movements_df = create_df(
        spark, [(1, *movement) for movement in enumerate(changes)], "key", "n", "change"
    )
    movements_df = movements_df.withColumn("change", F.col("change").cast("int"))
    result_df = compute_floored_balances(
        movements_df, SkewAwareWindow.over(movements_df, ["key"], ["n"]), "change"
    )
    balances = accumulate(
        changes, lambda balance, change: max(balance + change, 0), initial=0
    )
    expected = [(n, *balance_pair) for n, balance_pair in enumerate(pairwise(balances))]
    assert_same_rows(result_df.select("n", "previous_balance", "balance"), expected)


@pytest.mark.usefixtures("whole_and_sliced")
def test_trailing_counts_use_inclusive_window_bounds(spark, events):
    expected = [
        (
            n,
            sum(
                other_key == key and ts - HALF_HOUR <= other_ts <= ts
                for _, other_key, other_ts in events
            ),
        )
        for n, key, ts in events
    ]
    events_df = create_df(spark, events, "n", "key", "t")
    counts_df = bursts.add_trailing_counts(events_df, "key", "t", "n", HALF_HOUR)
    assert_same_rows(counts_df.select("n", "in_window"), expected)


def test_session_ends_only_when_gap_exceeds_threshold(spark, events):
    sessions_by_key = defaultdict(list)
    for n, key, ts in sorted(events, key=lambda event: event[2]):
        if not sessions_by_key[key] or ts - sessions_by_key[key][-1][-1][1] > HALF_HOUR:
            sessions_by_key[key].append([])
        sessions_by_key[key][-1].append((n, ts))
    expected = [
        (key, session[0][1], session[-1][1], len(session), sum(n for n, _ in session))
        for key, sessions in sessions_by_key.items()
        for session in sessions
    ]
    events_df = create_df(spark, events, "n", "key", "t")
    bucketed_df = events_df.withColumn("stretch", bursts.time_bucket("t", HALF_HOUR))
    sessionized_df = bursts.sessionize_buckets(
        bursts.aggregate_time_buckets(bucketed_df, "key", "t", "n"), "key", HALF_HOUR
    )
    assert_same_rows(bursts.aggregate_sessions(sessionized_df, "key"), expected)


@pytest.mark.usefixtures("whole_and_sliced")
def test_exact_quantiles_match_nearest_rank_reference(spark):
    values = sorted(Random(7).choices(range(300), k=700))
    quantiles = {"low": Fraction(7, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        values[ceil(quantile * len(values)) - 1] for quantile in quantiles.values()
    ]
    df = create_df(spark, [("all", value) for value in values], "group", "value")
    histogram_df = df.groupBy("group", "value").count()
    assert to_tuples(group_quantiles(histogram_df, ["group"], "value", quantiles)) == [
        ("all", *expected)
    ]
    for bucket_width in (1, 70):
        assert (
            overall_quantiles(df, df.value, list(quantiles.values()), bucket_width)
            == expected
        )
