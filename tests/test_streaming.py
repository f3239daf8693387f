"""Test that results are unaffected by batch boundaries, arrival order, restarts and crashes."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import timestamp_at, make_envelope, order, make_payment
from tests.hostile_shop import build_fuzzed_dataset
from tests.support import (
    JOBS,
    ONE_FILE_PER_BATCH_CONF,
    assert_matches_check,
    assert_same_rows,
    to_tuples,
)
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.versions import get_current_rows
from tillwake.session import configured
from tillwake.shop import tables
from tillwake.shop.schema import ORDER_ITEMS, ORDERS, PAYMENTS
from tillwake.sources.change_log import stream_messages
from tillwake.sources.change_tables import RETRACTIONS, ChangeTable
from tillwake.sources.files import Files
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.ingest import DEAD_LETTERS, Ingest
from tillwake.streaming.jobs import (
    evolution,
    loading,
    order_state,
    payment_watch,
    resume,
    totals,
)
from tillwake.streaming.jobs.quarantine import VALID_MESSAGES, quarantine_dead_letters
from tillwake.streaming.runner import StreamJob

# Jobs that each return one output of the full ingest.
INGEST_COMPONENT_JOBS = [
    *[name for name in JOBS if name.startswith("ingest_")],
    "quarantine_dead_letters",
    "stream_payment_status_hourly",
    "stream_product_sales_daily",
    "stream_revenue_per_minute",
]
OTHER_STREAMS = [
    "evolve_order_schema",
    "overview_dashboard_refresh",
    "resume_from_commits",
    "stream_failed_payment_alerts",
    "stream_net_revenue",
    "stream_order_funnel",
    "stream_payment_order_match",
    "stream_sliding_revenue",
    "stream_top_products_daily",
]


@pytest.fixture(scope="module")
def scattered_log(tmp_path_factory) -> Path:
    return build_fuzzed_dataset(
        tmp_path_factory.mktemp("scattered"), seed=1, log_files=3
    ).path


@pytest.fixture(scope="module")
def ingested_out_of_order(spark, scattered_log) -> Warehouse:
    with configured(spark, ONE_FILE_PER_BATCH_CONF):
        return loading.FULL_INGEST.catch_up(spark, str(scattered_log), None)


@pytest.mark.parametrize("name", INGEST_COMPONENT_JOBS)
def test_full_ingest_handles_out_of_order_batches(
    spark, scattered_log, ingested_out_of_order, monkeypatch, name
):
    assert ingested_out_of_order.parts(RETRACTIONS)
    monkeypatch.setattr(StreamJob, "catch_up", lambda *_: ingested_out_of_order)
    assert_matches_check(name, JOBS[name](spark, str(scattered_log)), scattered_log)


@pytest.mark.parametrize("name", OTHER_STREAMS)
def test_stream_handles_out_of_order_batches(
    side_by_side, scattered_log, tmp_path, name
):
    def run_case(spark, job):
        out_dir = str(tmp_path / job)
        result_df = JOBS[job](spark, str(scattered_log), out_dir=out_dir)
        assert Warehouse.open(spark, out_dir).parts(RETRACTIONS)
        assert not result_df.isEmpty()
        assert_matches_check(job, result_df, scattered_log)

    side_by_side(run_case, ONE_FILE_PER_BATCH_CONF)


@pytest.mark.parametrize(
    "table", [tables.FACT_ORDERS, tables.ORDER_HISTORY, tables.FACT_INVENTORY]
)
def test_files_are_partitioned_by_month_and_sorted(ingested_out_of_order, table):
    for part in ingested_out_of_order.parts(table.table):
        for file in Path(ingested_out_of_order.path(table.table, part)).glob(
            "*.parquet"
        ):
            arrow_table = pq.ParquetFile(file).read()
            assert {f"{t:%Y%m}" for t in arrow_table[table.month_of].to_pylist()} == {
                str(part.month)
            }
            sort_keys = to_tuples(arrow_table.select(table.sort_by))
            assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_recovery_is_exactly_once(
    spark, folder, out_dir, monkeypatch, after_commit
):
    original_publish = Files.publish_text

    def simulate_crash(*args):
        if after_commit:
            original_publish(*args)
        raise OSError("made to fail")

    # The last message is intentionally malformed.
    folder.log(
        ORDERS,
        [make_envelope("c", order(1), 1), make_envelope("c", order(2), None), "{"],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "publish_text", simulate_crash)
        totals.stream_revenue_per_minute(spark, str(folder), out_dir=out_dir)
    assert Warehouse.open(spark, out_dir).commit_number == after_commit

    revenue_df = totals.stream_revenue_per_minute(spark, str(folder), out_dir=out_dir)
    assert to_tuples(revenue_df) == [(timestamp_at("10:00"), 2, 20)]
    assert Warehouse.open(spark, out_dir).read(DEAD_LETTERS).count() == 1


def test_cached_blocks_lost_mid_batch_are_recomputed(spark, hostile_shop, monkeypatch):
    original_commit = Warehouse.commit

    def clear_cache_and_commit(warehouse, writes):
        spark.catalog.clearCache()
        return original_commit(warehouse, writes)

    monkeypatch.setattr(Warehouse, "commit", clear_cache_and_commit)
    funnel_df = order_state.stream_order_funnel(spark, str(hostile_shop))
    assert_matches_check("stream_order_funnel", funnel_df, hostile_shop)


def test_new_source_requires_only_table_definitions(spark, folder):
    shipments = SourceTable(
        "shipments", "shop.public.shipments", "shipment_id", {"status": ColumnType.TEXT}
    )
    table = ChangeTable(
        "fact_shipments", shipments, sort_by=("shipment_id", "_version")
    )
    updates = enumerate(["packed", "sent"], 1)
    folder.log(
        shipments,
        [
            make_envelope("u", {"id": 1, "status": status}, lsn)
            for lsn, status in updates
        ],
    )
    warehouse = Ingest("shipments", [table]).catch_up(spark, str(folder), None)
    current_df = get_current_rows(table.read(warehouse), "shipment_id")
    assert to_tuples(current_df.select("shipment_id", "status")) == [(1, "sent")]


def test_running_stream_picks_up_new_files(spark, folder, out_dir):
    job = totals.REVENUE_STREAM
    messages_df = stream_messages(spark, str(folder), job.sources)
    query = job.start(messages_df, out_dir, every=timedelta(milliseconds=100))
    try:
        for n in (1, 2):
            folder.log(ORDERS, [make_envelope("c", order(n), n)])
            query.processAllAvailable()
            revenue_df = tables.REVENUE_PER_MINUTE.read(Warehouse.open(spark, out_dir))
            assert to_tuples(revenue_df) == [(timestamp_at("10:00"), n, 10 * n)]
    finally:
        query.stop()


def test_new_file_with_old_modification_time_is_ingested(spark, folder, out_dir):
    folder.log(ORDERS, [make_envelope("c", order(1), 1)])
    loading.ingest_orders(spark, str(folder), out_dir=out_dir)
    folder.log(ORDERS, [make_envelope("c", order(2), 2)])
    os.utime(max(folder.path.glob("change_log.parquet/*")), (10**9, 10**9))
    assert loading.ingest_orders(spark, str(folder), out_dir=out_dir).count() == 2


def test_stream_preserves_session_conf_and_owns_its_output_dir(spark, folder, out_dir):
    original_conf = spark.conf.getAll
    loading.ingest_orders(spark, str(folder), out_dir=out_dir)
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="belongs to ingest_orders"):
        totals.stream_revenue_per_minute(spark, str(folder), out_dir=out_dir)


def test_rollup_stays_exact_when_row_amounts_overflow(spark, folder, out_dir):
    def ingest_and_get_revenue(item_id, quantity):
        item = {"id": item_id, "quantity": quantity, "unit_price": "9000000000.00"}
        folder.log(ORDER_ITEMS, [make_envelope("c", item, 1)])
        sales_df = totals.stream_product_sales_daily(
            spark, str(folder), out_dir=out_dir
        )
        return sales_df.first().revenue

    assert ingest_and_get_revenue(1, 2**31 - 1) is None
    assert ingest_and_get_revenue(2, -(2**31)) == -9_000_000_000
    items_df = tables.FACT_ORDER_ITEMS.read(Warehouse.open(spark, out_dir))
    assert to_tuples(items_df.select("revenue")) == [(None,), (None,)]


def test_key_only_delete_retracts_revenue_and_supersedes_stale_update(
    spark, folder, out_dir
):
    def ingest_and_get_net_revenue(message):
        folder.log(ORDERS, [message])
        return to_tuples(
            order_state.stream_net_revenue(spark, str(folder), out_dir=out_dir)
        )

    assert ingest_and_get_net_revenue(make_envelope("u", order(1), 2)) == [
        (timestamp_at("10:00"), 1, 10)
    ]
    assert ingest_and_get_net_revenue(make_envelope("d", {"id": 1}, 4)) == []
    assert ingest_and_get_net_revenue(make_envelope("u", order(1, "shipped"), 3)) == []
    corrections_df = Warehouse.open(spark, out_dir).read(
        order_state.REVENUE_CORRECTIONS.table
    )
    assert_same_rows(
        corrections_df,
        [(timestamp_at("10:00"), 1, 10), (timestamp_at("10:00"), -1, -10)],
    )


def test_late_changes_merge_reassign_and_split_failure_sessions(spark, folder, out_dir):
    def ingest_and_get_alerts(source, op, row, lsn):
        folder.log(source, [make_envelope(op, row, lsn)])
        alerts_df = payment_watch.stream_failed_payment_alerts(
            spark, str(folder), out_dir=out_dir
        )
        return to_tuples(alerts_df)

    failure_times = enumerate(["01:00", "01:10", "02:10", "02:20"])
    folder.log(
        PAYMENTS,
        [
            make_envelope("u", make_payment(n, 1, "failed", timestamp_at(t)), 1)
            for n, t in failure_times
        ],
    )
    expected_session = (timestamp_at("01:00"), timestamp_at("02:20"), 5, 50)
    assert ingest_and_get_alerts(ORDERS, "c", order(1, customer_id=7), 1) == []
    assert ingest_and_get_alerts(
        PAYMENTS, "u", make_payment(9, 1, "failed", timestamp_at("01:40")), 1
    ) == [(7, *expected_session)]
    assert ingest_and_get_alerts(ORDERS, "u", order(1, customer_id=8), 2) == [
        (8, *expected_session)
    ]
    assert (
        ingest_and_get_alerts(
            PAYMENTS, "u", make_payment(9, 1, "success", timestamp_at("01:40")), 2
        )
        == []
    )


def test_schema_evolution_adds_order_column_without_rewrite(spark, folder, out_dir):
    table = evolution.EVOLVING_ORDERS.table

    def ingest(row, lsn):
        folder.log(ORDERS, [make_envelope("u", row, lsn)])
        orders_df = evolution.evolve_order_schema(spark, str(folder), out_dir=out_dir)
        coupon_codes = dict(to_tuples(orders_df.select("order_id", "coupon_code")))
        return coupon_codes, Warehouse.open(spark, out_dir)

    coupons, original = ingest(order(1), 1)
    assert coupons == {1: None}
    assert "coupon_code" not in original.columns(table)
    ingest(order(2, coupon_code="TEN"), 2)
    coupons, evolved = ingest(order(3), 3)
    assert coupons == {1: None, 2: "TEN", 3: None}
    assert set(evolved.columns(table)) - set(original.columns(table)) == {"coupon_code"}
    assert set(original.parts(table)) < set(evolved.parts(table))


def test_quarantine_deduplicates_replayed_offsets(spark, folder, out_dir):
    # A valid message, its redelivery, a skipped message and an intentionally malformed one.
    messages = [*[make_envelope("c", order(1), 1)] * 2, make_envelope("t", {}, 2), "{"]
    for _ in range(2):
        rows = [
            (ORDERS.topic, 0, n, None, message, timestamp_at("10:00"))
            for n, message in enumerate(messages)
        ]
        folder.add("change_log", rows)
        dead_letters_df = quarantine_dead_letters(spark, str(folder), out_dir=out_dir)
        assert to_tuples(dead_letters_df.select("log_offset", "reason", "message")) == [
            (3, "bad_json", "{")
        ]
        assert_same_rows(Warehouse.open(spark, out_dir).read(VALID_MESSAGES), rows[:2])


@pytest.mark.usefixtures("tiny_slices")
def test_resumed_consumer_commits_offsets_and_delivers_exactly_once(
    spark, folder, out_dir
):
    folder.log(ORDERS, [make_envelope("c", order(n), n) for n in (1, 2, 1)])
    commits_with_rewind = [
        (ORDERS.topic, 0, 3, timestamp_at("09:00")),
        (ORDERS.topic, 0, 1, timestamp_at("09:30")),
    ]
    folder.add("consumer_commits", commits_with_rewind)
    for _ in range(2):
        delivered_df = resume.resume_from_commits(spark, str(folder), out_dir=out_dir)
        assert to_tuples(delivered_df) == [(ORDERS.topic, 0, 1, 2, "c", 2)]
        offsets_df = Warehouse.open(spark, out_dir).read(resume.COMMITTED_OFFSETS)
        assert to_tuples(offsets_df) == [(ORDERS.topic, 0, 3, timestamp_at("10:00"))]
