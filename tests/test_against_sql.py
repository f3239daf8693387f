"""Check that every job with a reference SQL query exactly matches DuckDB's result."""

import pytest

from tests.support import TINY_SLICES_CONF, CHECKS, JOBS, assert_matches_check
from tillwake import catalog, settings

# The streaming tests cover the streaming jobs, using the same data in several micro-batches.
BATCH_JOBS = sorted(set(CHECKS) - set(catalog.discover_streaming_jobs()))

# These jobs return rows even when their input is empty.
NON_EMPTY_RESULT_JOBS = (
    "active_orders",
    "check_constraints",
    "ingest_all_topics",
    "multi_window_metrics",
    "order_conversion",
    "overview_dashboard_refresh",
    "payment_success_rate",
    "revenue_today",
    "rollup_vs_fact",
    "table_row_counts",
)


def make_sql_parity_test(data_dir):
    def check_job(spark, name):
        assert_matches_check(name, JOBS[name](spark, str(data_dir)), data_dir)

    return check_job


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_sql_on_shop_tables(side_by_side, test_data, name):
    side_by_side(make_sql_parity_test(test_data / "sf0.01"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_on_edge_case_rows_with_tiny_slices(
    side_by_side, hostile_shop, name
):
    side_by_side(make_sql_parity_test(hostile_shop), TINY_SLICES_CONF)


@pytest.mark.parametrize(
    "name", ["live_orders", "multi_window_metrics", "upsert_log_into_orders"]
)
def test_matches_sql_when_keys_exceed_broadcast_limit(side_by_side, hostile_shop, name):
    side_by_side(
        make_sql_parity_test(hostile_shop),
        TINY_SLICES_CONF | {settings.MAX_BROADCAST_KEYS.key: 0},
    )


@pytest.mark.parametrize(
    "name", ["delivery_audit", "import_new_products", "ingest_orders"]
)
def test_matches_sql_with_ansi_mode_disabled(side_by_side, hostile_shop, name):
    side_by_side(
        make_sql_parity_test(hostile_shop), {"spark.sql.ansi.enabled": "false"}
    )


@pytest.mark.parametrize("name", NON_EMPTY_RESULT_JOBS)
def test_matches_sql_on_empty_tables(side_by_side, folder, name):
    side_by_side(make_sql_parity_test(folder.path))
