"""Test backfills, compaction, expiry, repairs, resyncs and monitoring of a running ingest."""

from decimal import Decimal

import pytest

from tests.builders import timestamp_at, make_envelope, order
from tests.support import JOBS, assert_same_rows, to_tuples
from tillwake.operators.versions import get_rows_as_of
from tillwake.plans.history.state import state_now_vs_past
from tillwake.plans.maintenance.resync import resync_orders_from_export
from tillwake.plans.maintenance.retention import expire_old_versions
from tillwake.plans.monitoring.delivery import consumer_lag
from tillwake.shop import tables
from tillwake.shop.data import IngestedShopSnapshot, open_shop
from tillwake.shop.defaults import LOG_ENDS_AT
from tillwake.shop.schema import ORDERS, PRODUCTS
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.jobs.backfill import backfill_then_follow
from tillwake.streaming.jobs.compacting import compact
from tillwake.streaming.jobs.loading import FULL_INGEST, control_totals
from tillwake.streaming.jobs.repairs import OPEN_DEAD_LETTERS, replay_dead_letters


@pytest.fixture(scope="module")
def ingested(spark, hostile_shop) -> Warehouse:
    return FULL_INGEST.catch_up(spark, str(hostile_shop), None)


def test_interrupted_backfill_resumes_and_history_takes_precedence_over_log(
    spark, folder, out_dir
):
    folder.store(
        ORDERS,
        [
            ("c", order(1, customer_id=None), 5, timestamp_at(t))
            for t in ("10:00", "11:00")
        ],
    )
    folder.log(
        ORDERS,
        [make_envelope("c", order(1, amount="99"), 5), make_envelope("c", order(2), 6)],
    )

    def read_history_or_fail(source):
        if source.insert_only:
            raise OSError("made to fail")
        return open_shop(spark, str(folder)).changes(source)

    with pytest.raises(OSError, match="made to fail"):
        FULL_INGEST.backfill(Warehouse.open(spark, out_dir), read_history_or_fail)
    totals_df = backfill_then_follow(spark, str(folder), out_dir=out_dir).filter(
        "units > 0"
    )
    expected = [("agg_revenue_per_minute", 2, 20), ("order_versions", 2, None)]
    assert_same_rows(totals_df.select("table_name", "units", "amount"), expected)
    history_df = tables.ORDER_HISTORY.read(Warehouse.open(spark, out_dir))
    assert_same_rows(
        history_df["customer_id", "event_time"],
        [(None, timestamp_at("10:00")), (1, timestamp_at("10:00"))],
    )


def test_backfill_after_log_ingestion_is_rejected(spark, hostile_shop, ingested):
    with pytest.raises(ValueError, match="history must come first"):
        backfill_then_follow(spark, str(hostile_shop), out_dir=ingested.root)


def test_compaction_preserves_results_and_current_reads_skip_superseded_versions(
    ingested,
):
    compacted = compact(ingested, tables.VERSIONED_TABLES)
    assert_same_rows(control_totals(compacted), control_totals(ingested))
    before = IngestedShopSnapshot(ingested)
    after = IngestedShopSnapshot(compacted)
    for table in tables.VERSIONED_TABLES:
        keys = to_tuples(compacted.read(table.table).select(table.source.key))
        assert len(keys) == len(set(keys))
        assert not any(
            "superseded" in file for file in after.current(table.source).inputFiles()
        )
        assert_same_rows(after.current(table.source), before.current(table.source))
        assert_same_rows(after.versions(table.source), before.versions(table.source))


def test_incremental_state_counts_match_full_recompute(spark, ingested, folder):
    folder.add(
        "order_versions",
        IngestedShopSnapshot(ingested).versions(ORDERS).toArrow().to_pylist(),
    )
    incremental, recomputed = (
        to_tuples(state_now_vs_past(spark, data_dir, now=LOG_ENDS_AT))
        for data_dir in (ingested.root, str(folder))
    )
    assert incremental == recomputed


@pytest.mark.parametrize("name", ["recent_errors", "dead_letter_summary"])
def test_error_reports_require_only_ingest_output(spark, hostile_shop, ingested, name):
    assert_same_rows(
        JOBS[name](spark, ingested.root), JOBS[name](spark, str(hostile_shop))
    )


def test_consumer_lag_uses_ingest_offsets(spark, folder, out_dir):
    folder.log(ORDERS, [make_envelope("c", order(1), 1), make_envelope("t", {}, 2)])
    FULL_INGEST.catch_up(spark, str(folder), out_dir)
    folder.log_at(ORDERS, {7: make_envelope("c", order(2), 3)}, timestamp_at("10:30"))
    lag_df = consumer_lag(spark, str(folder), ingest_dir=out_dir)
    assert to_tuples(lag_df) == [
        (ORDERS.topic, 0, 2, timestamp_at("10:00"), 7, 2, 1, timestamp_at("10:30"))
    ]


def test_expiry_preserves_state_from_horizon_onward_and_is_rerunnable(
    spark, hostile_shop, out_dir
):
    first_horizon = timestamp_at("10:30")
    second_horizon = timestamp_at("11:30")
    retained_count = expire_old_versions(
        spark, str(hostile_shop), horizon=first_horizon, out_dir=out_dir
    ).count()
    before_df, after_df = (
        open_shop(spark, d).versions(PRODUCTS) for d in (str(hostile_shop), out_dir)
    )
    for as_of in (first_horizon, second_horizon):
        assert_same_rows(
            get_rows_as_of(after_df, "id", as_of),
            get_rows_as_of(before_df, "id", as_of),
        )
    assert (
        expire_old_versions(spark, out_dir, horizon=first_horizon).count()
        == retained_count
    )
    incremental_df = expire_old_versions(
        spark, out_dir, horizon=second_horizon, out_dir=out_dir
    )
    single_run_df = expire_old_versions(
        spark, str(hostile_shop), horizon=second_horizon
    )
    assert_same_rows(
        incremental_df.drop("rows_expired"), single_run_df.drop("rows_expired")
    )


def test_dead_letter_stays_open_until_repair_succeeds(spark, folder, out_dir):
    def replay_and_get_outcomes(repairs):
        folder.add(
            "dead_letter_repairs",
            [(n, ORDERS.topic, 0, *r) for n, r in repairs.items()],
        )
        result_df = replay_dead_letters(spark, str(folder), out_dir=out_dir)
        return sorted(to_tuples(result_df.select("log_offset", "outcome", "reason")))

    # The first three messages are intentionally malformed.
    folder.log(ORDERS, ["{", "{{", "{{{", make_envelope("c", order(1), 1)])
    new_message = make_envelope("c", order(2), 2)
    duplicate_message = make_envelope("c", order(1, amount="99"), 1)
    unchanged_outcomes = [(0, "duplicate", None), (1, "unrepaired", "bad_json")]
    initial_repairs = {1: (0, duplicate_message), 2: (2, new_message), 3: (2, "{}")}
    assert replay_and_get_outcomes(initial_repairs) == [
        *unchanged_outcomes,
        (2, "dead", "missing_op"),
    ]
    assert replay_and_get_outcomes({4: (2, new_message)}) == [
        *unchanged_outcomes,
        (2, "ingested", None),
    ]
    warehouse = Warehouse.open(spark, out_dir)
    assert to_tuples(tables.REVENUE_PER_MINUTE.read(warehouse)) == [
        (timestamp_at("10:00"), 2, 20)
    ]
    assert tables.ORDER_HISTORY.read(warehouse).count() == 2
    assert to_tuples(warehouse.read(OPEN_DEAD_LETTERS).select("original_message")) == [
        ("{{",)
    ]


def test_resync_repairs_replica_idempotently_and_preserves_newer_changes(
    spark, folder, out_dir
):
    folder.store(
        ORDERS, [("c", order(n), 1, timestamp_at("10:00")) for n in (1, 2, 3, 4)]
    )
    folder.log(ORDERS, [make_envelope("u", order(4, "delivered"), 60)])
    order_with_micros = order(1, updated_at=timestamp_at("10:00:00.000999"))
    folder.add(
        "source_orders",
        [order_with_micros, order(2, amount="7"), order(4, "shipped"), order(5)],
    )
    for _ in range(2):
        corrections_df = resync_orders_from_export(
            spark, str(folder), lsn=50, out_dir=out_dir
        )
        expected = [(2, "u", Decimal(7)), (3, "d", None), (5, "c", Decimal(10))]
        assert_same_rows(
            corrections_df.select("order_id", "op", "total_amount"), expected
        )
    resynced_df = (
        open_shop(spark, out_dir).current(ORDERS).select("order_id", "_version")
    )
    assert_same_rows(resynced_df, [(1, 1), (2, 50), (4, 60), (5, 50)])
