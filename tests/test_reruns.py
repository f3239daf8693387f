"""Test that rerunning a job after new input arrives gives the same result as a single full run."""

import pytest

from tests.builders import timestamp_at, make_envelope, order
from tests.hostile_shop import build_fuzzed_dataset
from tests.support import (
    JOBS,
    ONE_FILE_PER_BATCH_CONF,
    assert_matches_check,
    assert_same_rows,
    to_tuples,
)
from tillwake.plans.maintenance import imports
from tillwake.plans.maintenance.upsert import upsert_log_into_orders
from tillwake.shop.schema import CUSTOMERS, ORDERS, PRODUCTS, SOURCE_CONSTRAINTS
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.jobs.resume import resume_from_commits
from tillwake.streaming.jobs.totals import stream_unique_customers

IMPORTS = {
    CUSTOMERS: (imports.import_new_customers, "customer_imports", ("Ana", "ID")),
    PRODUCTS: (
        imports.import_new_products,
        "product_imports",
        ("Kite", "Toys", "3", 1),
    ),
}


@pytest.mark.parametrize("source", IMPORTS, ids=lambda source: source.name)
def test_import_reconciles_source_changes_between_runs(spark, folder, out_dir, source):
    (job, staging_table, other_values), unique_col = (
        IMPORTS[source],
        SOURCE_CONSTRAINTS[source].unique,
    )

    def import_and_get_ids(changes, import_keys):
        rows = [
            (op, {"id": n, unique_col: key}, lsn, timestamp_at("09:00"))
            for op, n, key, lsn in changes
        ]
        folder.store(source, rows)
        folder.add(
            staging_table, [(ord(key), key, *other_values) for key in import_keys]
        )
        job(spark, str(folder), out_dir=out_dir)
        imported_df = Warehouse.open(spark, out_dir).read(
            imports.imported_table(source)
        )
        rows = to_tuples(imported_df.select(unique_col, "id"))
        assert len(rows) == len(set(dict(rows).values()))
        return dict(rows)

    assert import_and_get_ids([("c", 1, "a", 1)], "") == {"a": 1}
    second_run_ids = import_and_get_ids([("d", 1, "a", 2), ("c", 2, "b", 3)], "acd")
    assert set(second_run_ids) == set("abcd")
    assert second_run_ids["b"] == 2 < min(second_run_ids[key] for key in "acd")

    # The source reuses the ID of "a", inserts "c" with its imported ID and "d" with a different ID.
    source_inserts = [
        ("c", second_run_ids["a"], "x", 4),
        ("c", second_run_ids["c"], "c", 5),
        ("c", 0, "d", 6),
    ]
    third_run_ids = import_and_get_ids(source_inserts, "")
    assert third_run_ids.pop("a") > max(second_run_ids.values())
    assert third_run_ids == {
        "b": 2,
        "x": second_run_ids["a"],
        "c": second_run_ids["c"],
        "d": 0,
    }


def test_late_original_before_resume_offset_retracts_delivered_duplicate(
    spark, folder, out_dir
):
    folder.add("consumer_commits", [(ORDERS.topic, 0, 5, timestamp_at("09:00"))])
    for offset, expected_count in ((9, 1), (2, 0)):
        folder.log_at(ORDERS, {offset: make_envelope("c", order(1), 1)})
        assert (
            resume_from_commits(spark, str(folder), out_dir=out_dir).count()
            == expected_count
        )


def test_upsert_version_ties_prefer_stored_row_then_lowest_offset(
    spark, folder, out_dir
):
    folder.store(ORDERS, [("c", order(2, "pending"), 7, timestamp_at("09:00"))])
    for offset, status, expected_status in (
        (9, "shipped", "shipped"),
        (2, "paid", "paid"),
        (5, "", "paid"),
    ):
        folder.log_at(
            ORDERS,
            {offset + n: make_envelope("u", order(n, status), 7) for n in (1, 2)},
        )
        merged_df = upsert_log_into_orders(spark, str(folder), out_dir=out_dir)
        assert_same_rows(
            merged_df.select("order_id", "status"),
            [(1, expected_status), (2, "pending")],
        )


def test_sketches_exclude_customers_of_retracted_duplicates(spark, folder, out_dir):
    def get_estimates():
        result_df = stream_unique_customers(spark, str(folder), out_dir=out_dir)
        return {period: counts for _, period, *counts in to_tuples(result_df)}

    next_day_order = order(
        99, customer_id=99, created_at=timestamp_at("10:00", "2024-02-02")
    )
    duplicates = {
        100 + n: make_envelope("c", order(n, customer_id=10 + n), 1) for n in range(21)
    }
    folder.log_at(ORDERS, duplicates | {200: make_envelope("c", next_day_order, 1)})
    assert get_estimates()["all"] == [22, 22]
    folder.log(
        ORDERS, [make_envelope("c", order(n, customer_id=5), 1) for n in range(20)]
    )
    expected_totals = dict.fromkeys(("2024-02", "all"), [22, 3])
    assert get_estimates() == {
        "2024-02-01": [21, 2],
        "2024-02-02": [1, 1],
        **expected_totals,
    }


@pytest.mark.parametrize(
    "name",
    [
        "backfill_then_follow",
        "compact_running_ingest",
        "monitor_running_ingest",
        "replay_dead_letters",
        "resync_orders_from_export",
        "upsert_log_into_orders",
    ],
)
def test_out_of_order_batches_and_reruns_give_same_result(side_by_side, tmp_path, name):
    def run_case(spark, job):
        data_dir = build_fuzzed_dataset(
            tmp_path / job / "data", seed=3, log_files=2
        ).path
        for _ in range(1 if job == "upsert_log_into_orders" else 2):
            result_df = JOBS[job](
                spark, str(data_dir), out_dir=str(tmp_path / job / "out")
            )
            assert_matches_check(job, result_df, data_dir)

    side_by_side(run_case, ONE_FILE_PER_BATCH_CONF)
