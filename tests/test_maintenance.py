"""Tests for the output and idempotency of jobs that write data."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import DataFolder, timestamp_at, make_envelope, order
from tests.hostile_shop import build_fuzzed_dataset
from tests.support import assert_same_rows, query_duckdb, to_tuples
from tillwake.operators.envelopes import decode_accepted_changes, extract_source_rows
from tillwake.plans.maintenance import imports, publishing, purge
from tillwake.plans.maintenance.compaction import (
    compact_product_versions,
    merge_rollup_partials,
)
from tillwake.plans.maintenance.upsert import MERGED_ORDERS, upsert_log_into_orders
from tillwake.plans.monitoring.storage import table_storage_stats
from tillwake.plans.reports.wide_orders import order_wide_table
from tillwake.shop.data import open_shop
from tillwake.shop.schema import CUSTOMERS, ORDERS, PRODUCTS, SOURCES, VERSION_TABLES
from tillwake.sources.change_log import LOG_POSITION_KEY, read_log
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.jobs.loading import ingest_orders, initial_snapshot_load


def test_snapshot_load_is_idempotent_and_ingest_resumes_from_it(spark, folder, out_dir):
    folder.add(
        "source_orders",
        [order(1, created_at=timestamp_at("02:30:00.123999", "2024-03-10"))],
    )
    for _ in range(2):
        snapshot_df = initial_snapshot_load(spark, str(folder), lsn=50, out_dir=out_dir)
        (row,) = snapshot_df.collect()
        assert (row.op, row.created_at) == (
            "r",
            timestamp_at("02:30:00.123", "2024-03-10"),
        )
    folder.log(
        ORDERS,
        [make_envelope("r", order(1), 50), make_envelope("u", order(1, "shipped"), 51)],
    )
    versions_df = ingest_orders(spark, str(folder), out_dir=out_dir)
    assert_same_rows(
        versions_df.select("_version", "status"), [(50, "paid"), (51, "shipped")]
    )


def test_upsert_rewrites_only_affected_partitions(spark, folder, out_dir):
    def run_upsert():
        merged_df = upsert_log_into_orders(spark, str(folder), out_dir=out_dir)
        parts = Warehouse.open(spark, out_dir).parts(MERGED_ORDERS)
        return sorted(to_tuples(merged_df.select("order_id", "action"))), {
            p.month: p for p in parts
        }

    creation_times = {n: timestamp_at("10:00", f"2023-{n:02}-15") for n in (1, 2, 3)}
    folder.store(
        ORDERS,
        [("c", order(n, created_at=ts), 5, ts) for n, ts in creation_times.items()],
    )
    _, parts_before = run_upsert()
    changes = [
        ("u", order(1), 5),
        ("d", {"id": 2}, 6),
        ("u", order(3), 6),
        ("c", order(4), 1),
    ]
    folder.log(ORDERS, [make_envelope(*change) for change in changes])
    actions, parts_after = run_upsert()
    assert actions == [(1, "kept"), (2, "deleted"), (3, "updated"), (4, "inserted")]
    assert set(parts_after) == {197001, 202301, 202402}
    assert parts_after[202301] == parts_before[202301]
    assert run_upsert() == ([(n, "kept") for n in (1, 2, 3, 4)], parts_after)


def test_compaction_preserves_current_state_and_is_idempotent(
    spark, hostile_shop, folder
):
    compacted_df = compact_product_versions(spark, str(hostile_shop))
    folder.add("product_versions", compacted_df.toArrow().to_pylist())
    before = open_shop(spark, str(hostile_shop))
    after = open_shop(spark, str(folder))
    assert_same_rows(after.current(PRODUCTS), before.current(PRODUCTS))
    assert (
        compact_product_versions(spark, str(folder))
        .filter("rows_removed > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("job", [merge_rollup_partials, order_wide_table])
def test_rerun_overwrites_table(spark, hostile_shop, out_dir, job):
    first_run_df = job(spark, str(hostile_shop), out_dir=out_dir)
    assert_same_rows(job(spark, str(hostile_shop), out_dir=out_dir), first_run_df)


def test_appending_tombstones_completes_purge(spark, tmp_path, out_dir):
    folder = build_fuzzed_dataset(tmp_path / "shop", seed=2)
    purged_df = purge.purge_cancelled_orders(spark, str(folder), out_dir=out_dir)
    assert purged_df.select("table_name").distinct().count() == 3
    for source, table in purge.TOMBSTONE_TABLES.items():
        tombstones_df = Warehouse.open(spark, out_dir).read(table)
        assert dict(tombstones_df.dtypes) == source.stored_columns
        folder.add(VERSION_TABLES[source], tombstones_df.toArrow().to_pylist())
        assert (
            open_shop(spark, str(folder))
            .current(source)
            .join(purged_df, "order_id")
            .isEmpty()
        )
    assert purge.purge_cancelled_orders(spark, str(folder)).isEmpty()


@pytest.mark.usefixtures("whole_and_sliced")
def test_customer_import_is_idempotent_and_assigns_unused_ids(
    spark, test_data, out_dir
):
    data_dir = test_data / "sf0.01"
    inserted_df = imports.import_new_customers(spark, str(data_dir), out_dir=out_dir)
    first_row_per_new_email_sql = """
        SELECT * FROM customer_imports ANTI JOIN customers_now USING (email)
        WHERE email IS NOT NULL AND full_name IS NOT NULL AND country IS NOT NULL
        QUALIFY line_id = min(line_id) OVER (PARTITION BY email)"""
    assert_same_rows(
        inserted_df.drop("id"), query_duckdb(data_dir, first_row_per_new_email_sql)
    )

    ids = [new_id for (new_id,) in to_tuples(inserted_df.select("id"))]
    ((max_existing_id,),) = to_tuples(
        query_duckdb(data_dir, "SELECT max(id) FROM customer_versions")
    )
    assert len(set(ids)) == len(ids)
    assert min(ids) > max_existing_id

    assert imports.import_new_customers(spark, str(data_dir), out_dir=out_dir).isEmpty()
    warehouse = Warehouse.open(spark, out_dir)
    stored_df = warehouse.read(imports.imported_table(CUSTOMERS))
    existing_df = stored_df.filter(stored_df.id <= max_existing_id)
    new_df = stored_df.filter(stored_df.id > max_existing_id)
    assert_same_rows(existing_df, query_duckdb(data_dir, "SELECT * FROM customers_now"))
    assert_same_rows(new_df.select("id", "email"), inserted_df.select("id", "email"))
    incomplete_sql = (
        "SELECT * FROM customer_imports WHERE email || full_name || country IS NULL"
    )
    assert_same_rows(
        warehouse.read(imports.rejected_table(CUSTOMERS)),
        query_duckdb(data_dir, incomplete_sql),
    )


def test_import_reuses_deleted_product_sku_but_not_its_id(
    spark, folder: DataFolder, out_dir
):
    def run_import():
        result_df = imports.import_new_products(spark, str(folder), out_dir=out_dir)
        return [row.outcome for row in result_df.orderBy("line_id").collect()]

    product = {"id": 900, "sku": "A"}
    folder.store(
        PRODUCTS,
        [
            ("c", product, 1, timestamp_at("09:00")),
            ("d", product, 2, timestamp_at("09:30")),
        ],
    )
    prices = ("12,50", "12.5", "3")
    folder.add(
        "product_imports",
        [
            (line_id, "A", "Kite", "Toys", price, 1)
            for line_id, price in enumerate(prices)
        ],
    )
    assert run_import() == ["rejected", "inserted", "repeated"]
    assert run_import() == ["rejected", "exists", "exists"]
    (stored_product,) = (
        Warehouse.open(spark, out_dir).read(imports.imported_table(PRODUCTS)).collect()
    )
    assert stored_product.id > 900
    assert stored_product.price == Decimal("12.50")


@pytest.mark.usefixtures("tiny_slices")
def test_order_changes_encode_decode_round_trip(spark, hostile_shop, out_dir):
    publishing.encode_order_changes(spark, str(hostile_shop), out_dir=out_dir)
    log_df = read_log(spark, out_dir)
    changes_df = open_shop(spark, str(hostile_shop)).changes(ORDERS)
    assert log_df.select(*LOG_POSITION_KEY).distinct().count() == changes_df.count()
    non_null_df = changes_df.dropna()
    decoded_df = extract_source_rows(decode_accepted_changes(log_df, [ORDERS]), ORDERS)
    matched_df = decoded_df.join(non_null_df, ["order_id", "_version"], "left_semi")
    assert_same_rows(matched_df.select(*non_null_df.columns), non_null_df)


def test_each_topic_is_routed_unchanged_to_its_own_partition(
    spark, hostile_shop, out_dir
):
    publishing.route_topics(spark, str(hostile_shop), out_dir=out_dir)
    for source in SOURCES:
        routed_df = spark.read.parquet(f"{out_dir}/routed/target_table={source.name}")
        expected_sql = (
            f"SELECT DISTINCT * FROM change_log WHERE topic = '{source.topic}'"
        )
        assert_same_rows(routed_df, query_duckdb(hostile_shop, expected_sql))


def test_storage_stats_match_files_on_disk(spark, hostile_shop, out_dir):
    stats = table_storage_stats(spark, str(hostile_shop), out_dir=out_dir).collect()
    assert {row.table_name for row in stats} == set(VERSION_TABLES.values())
    assert stats == sorted(stats, key=lambda row: -row.row_count)
    for row in stats:
        files = list(Path(out_dir, row.table_name).rglob("part-*.parquet"))
        assert row.files == len(files)
        assert row.bytes_on_disk == sum(file.stat().st_size for file in files)
        is_partitioned_by_month = row.table_name in (
            "order_versions",
            "payment_versions",
            "inventory_ledger",
        )
        partition_count_expr = (
            "count(DISTINCT [strftime(created_at, '%Y%m')])"
            if is_partitioned_by_month
            else "1"
        )
        expected_counts = query_duckdb(
            hostile_shop,
            f"SELECT count(*), {partition_count_expr} FROM {row.table_name}",
        )
        assert to_tuples(expected_counts) == [(row.row_count, row.partitions)]
