"""Tests that pruned reads return every matching row while skipping most unrelated data."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.builders import timestamp_at, make_envelope, order
from tests.support import assert_same_rows, to_tuples
from tillwake.operators.lookup import KeySet
from tillwake.plans.history.state import recent_order_history
from tillwake.plans.reports.orders import live_orders
from tillwake.session import configured
from tillwake.settings import MAX_BROADCAST_KEYS
from tillwake.shop.data import IngestedShopSnapshot
from tillwake.shop.schema import ORDERS
from tillwake.streaming.jobs.loading import FULL_INGEST

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_key_lookup_matches_semi_join(spark, broadcast_limit):
    rng = Random(11)
    ids = [
        None,
        0,
        -(2**63),
        2**63 - 1,
        *[rng.randint(-9, 2**bits) for bits in range(60)],
    ]
    rows = [(rng.choice("abc"), *rng.choices(ids, k=2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "topic string, id long, version long")
    keys_df = spark.createDataFrame(rows[::4], df.schema)
    with configured(spark, {MAX_BROADCAST_KEYS.key: broadcast_limit}):
        matched_df = KeySet.of(keys_df).matching(df)
        assert_same_rows(matched_df, df.join(keys_df, keys_df.columns, "left_semi"))
        assert KeySet.of(keys_df.limit(0)).matching(df).isEmpty()


def test_outlier_keys_do_not_widen_range_filters(spark):
    df = spark.range(100_000)
    keys_df = df.filter("id IN (0, 40000) OR id >= 99000")
    with configured(spark, {MAX_BROADCAST_KEYS.key: 0}):
        assert_same_rows(KeySet.of(keys_df).narrow(df), keys_df)


def test_finds_latest_rows_when_recent_hours_have_only_deleted_or_duplicate_rows(
    spark, folder
):
    hours = [
        timestamp_at("12:00") - timedelta(hours=hours_ago) for hours_ago in range(60)
    ]
    inserts = [
        ("c", order(n, created_at=hour), 1, hours[-1]) for n, hour in enumerate(hours)
    ]
    deletes = [("d", {"id": n}, 2, hours[-1]) for n in range(55)]
    redeliveries = [
        (op, row, version, hours[row["id"]]) for op, row, version, _ in deletes
    ]
    folder.store(ORDERS, inserts + deletes + redeliveries)
    assert to_tuples(live_orders(spark, str(folder), n=2).select("order_id")) == [
        (55,),
        (56,),
    ]
    latest_df = recent_order_history(spark, str(folder), n=1)
    assert to_tuples(latest_df.select("order_id", "event_time")) == [(54, hours[-1])]


def test_recent_changes_read_table_partitioned_by_filter_column(spark, folder):
    old_timestamp = timestamp_at("10:00", "2023-12-01")
    old_order = order(1, created_at=old_timestamp)
    folder.log(
        ORDERS,
        [
            make_envelope("c", old_order, 1, old_timestamp),
            make_envelope("c", order(2), 2),
        ],
    )
    folder.log(ORDERS, [make_envelope("u", old_order, 3)])
    shop = IngestedShopSnapshot(FULL_INGEST.catch_up(spark, str(folder), None))
    for time_column, expected_versions in {
        "created_at": [(2,)],
        "event_time": [(2,), (3,)],
    }.items():
        recent_df = shop.changes(ORDERS, timestamp_at("00:00"), time_column)
        assert_same_rows(recent_df.select("_version"), expected_versions)
        assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
            "yyyymm=202402"
        }
