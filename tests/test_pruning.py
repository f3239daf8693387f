"""Test that pruning keeps the cost of batches and last-hour reports independent of history size."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_envelope, order, make_payment
from tests.support import assert_same_rows, count_scanned_rows, to_tuples
from tillwake import settings
from tillwake.functions.times import timestamp_lit
from tillwake.operators.versions import to_change_records
from tillwake.plans.dashboards.overview import (
    overview_dashboard_refresh,
    overview_from_tables,
)
from tillwake.plans.maintenance.upsert import upsert_log_into_orders
from tillwake.session import configured
from tillwake.shop.data import IngestedShopSnapshot
from tillwake.shop.schema import ORDERS, PAYMENTS
from tillwake.shop.tables import FACT_ORDERS, REVENUE_PER_MINUTE
from tillwake.sources.change_tables import RETRACTIONS
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.jobs.loading import FULL_INGEST, ORDER_INGEST
from tillwake.streaming.jobs.payment_watch import ALERT_STREAM, ALERTS
from tillwake.streaming.jobs.totals import REVENUE_STREAM


def tables_with_first_commit_files(files: set[str]) -> set[str]:
    """Return the names of the tables that have a file from the first commit in ``files``."""
    return {
        file.split("/load=")[0].rpartition("/")[2]
        for file in files
        if "/load=1-" in file
    }


def test_batch_of_new_orders_skips_existing_parts(spark, folder, out_dir, opened_files):
    def ingest_and_get_reread_tables(order_id, lsn, timestamp):
        # The second message is intentionally malformed.
        folder.log(
            ORDERS,
            [make_envelope("u", order(order_id), lsn, timestamp), "{"],
            timestamp,
        )
        opened_files.clear()
        FULL_INGEST.catch_up(spark, str(folder), out_dir)
        return tables_with_first_commit_files(opened_files)

    ingest_and_get_reread_tables(1, 10, timestamp_at("10:00"))
    assert ingest_and_get_reread_tables(2, 20, timestamp_at("11:00")) == set()
    assert ingest_and_get_reread_tables(1, 30, timestamp_at("12:00")) == {"order_state"}


def test_incremental_upsert_skips_processed_messages_and_unaffected_orders(
    spark, folder, out_dir, opened_files
):
    folder.store(ORDERS, [("c", order(1), 1, timestamp_at("09:00"))])
    folder.log(ORDERS, [make_envelope("c", order(2), 2)])
    upsert_log_into_orders(spark, str(folder), out_dir=out_dir)
    for file in folder.path.glob("change_log.parquet/*"):
        file.write_text("corrupted on purpose")
    folder.log(ORDERS, [make_envelope("u", order(2, "shipped"), 3)])
    merged_df = upsert_log_into_orders(spark, str(folder), out_dir=out_dir)
    assert_same_rows(
        merged_df.select("order_id", "action"), [(1, "kept"), (2, "updated")]
    )
    assert tables_with_first_commit_files(set(merged_df.inputFiles())) == {"orders"}


def test_merging_parts_applies_retractions(spark, folder, out_dir):
    with configured(spark, {settings.MERGE_FAN_IN.key: 2}):
        for offset in (9, 5, 1):
            folder.log_at(
                ORDERS, {offset: make_envelope("c", order(1, f"copy {offset}"), 1)}
            )
            warehouse = ORDER_INGEST.catch_up(spark, str(folder), out_dir)
    assert warehouse.parts(RETRACTIONS) == []
    assert to_tuples(warehouse.read(FACT_ORDERS.table).select("status")) == [
        ("copy 1",)
    ]


def test_new_payment_failures_do_not_rescan_old_failures(
    spark, folder, out_dir, opened_files
):
    folder.log(ORDERS, [make_envelope("c", order(1, customer_id=7), 1)])
    for first_id, time_of_day in ((0, "01:00"), (5, "09:00")):
        failures = [
            make_payment(first_id + n, 1, "failed", timestamp_at(time_of_day))
            for n in range(5)
        ]
        folder.log(
            PAYMENTS, [make_envelope("c", row, 2 + row["id"]) for row in failures]
        )
        opened_files.clear()
        warehouse = ALERT_STREAM.catch_up(spark, str(folder), out_dir)
    assert tables_with_first_commit_files(opened_files) == {"fact_orders"}
    assert_same_rows(
        ALERTS.read(warehouse),
        [(7, timestamp_at(t), timestamp_at(t), 5, 50) for t in ("01:00", "09:00")],
    )


def test_overview_from_ingested_tables_skips_order_versions(
    spark, folder, out_dir, opened_files
):
    for first_id, day in ((0, "2023-12-01"), (30, "2024-02-01")):
        new_orders = [
            order(first_id + n, created_at=timestamp_at(f"{n % 12:02}:00", day))
            for n in range(30)
        ]
        folder.log(
            ORDERS, [make_envelope("c", row, 1 + row["id"]) for row in new_orders]
        )
        overview_dashboard_refresh(
            spark, str(folder), now=timestamp_at("11:30"), out_dir=out_dir
        )
    opened_files.clear()
    metrics = to_tuples(overview_from_tables(spark, out_dir, now=timestamp_at("11:30")))
    assert {("active_orders", 1, 60), ("live_orders", 25, 10)} < set(metrics)
    warehouse_files = {file for file in opened_files if out_dir in file}
    assert not any("/fact_orders/" in file for file in warehouse_files)
    assert tables_with_first_commit_files(warehouse_files) == {"live_order_counts"}


def test_reading_last_hour_prunes_older_row_groups_in_month_partition(spark, out_dir):
    created_at = timestamp_lit(timestamp_at("00:00")) + F.make_dt_interval(
        mins=F.col("order_id").cast("int")
    )
    constant_exprs = (
        "1L AS customer_id",
        "'paid' AS status",
        "CAST(1 AS decimal(12,2)) AS total_amount",
    )
    orders_df = spark.range(40_000).selectExpr("id AS order_id", *constant_exprs)
    history_df = to_change_records(
        orders_df.withColumn("created_at", created_at), "c", 1, timestamp_at("00:00")
    )
    with configured(spark, {"parquet.block.size": 32_768}):
        warehouse = REVENUE_STREAM.backfill(
            Warehouse.open(spark, out_dir), lambda _: history_df
        )

    shop = IngestedShopSnapshot(warehouse)
    hour_ago = timestamp_at("00:00") + timedelta(minutes=39_940)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_scanned_rows(shop.buckets(REVENUE_PER_MINUTE).groupBy().count())
            == 40_000
        )
        for recent_df in (
            shop.buckets(REVENUE_PER_MINUTE, hour_ago),
            shop.changes(ORDERS, hour_ago),
        ):
            assert recent_df.count() == 60 <= count_scanned_rows(recent_df) < 4_000
