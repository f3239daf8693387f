from datetime import timedelta

import pytest

from tests.builders import timestamp_at, make_envelope, order
from tests.support import JOBS, assert_same_rows, to_tuples
from tillwake.plans.dashboards.features import feature_dashboard_refresh
from tillwake.plans.dashboards.overview import (
    overview_dashboard_refresh,
    overview_from_tables,
)
from tillwake.shop.schema import ORDERS
from tillwake.sources.warehouse import Table, Warehouse

# Each analyst panel is named after the job whose output it displays.
PANELS = (
    "revenue_timeseries",
    "multi_window_metrics",
    "order_funnel",
    "payment_status_recent",
    "unique_customers_per_minute",
    "distinct_estimates",
    "rollup_vs_fact",
    "recent_revenue_buckets",
    "state_now_vs_past",
    "recent_order_history",
)


@pytest.fixture(scope="module")
def refreshed(spark, hostile_shop, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("panels"))
    metrics_df = feature_dashboard_refresh(spark, str(hostile_shop), out_dir=out_dir)
    return metrics_df, Warehouse.open(spark, out_dir)


@pytest.mark.parametrize("name", PANELS)
def test_panel_matches_job_output_in_order(spark, hostile_shop, refreshed, name):
    options = {"n": 20} if name == "recent_revenue_buckets" else {}
    expected = JOBS[name](spark, str(hostile_shop), **options)
    if name == "multi_window_metrics":
        expected = expected.filter("basis = 'current'").drop("basis")
    _, warehouse = refreshed
    panel = warehouse.read(Table(f"panel_{name}")).orderBy("position")
    assert to_tuples(panel.select(*expected.columns)) == to_tuples(expected)


def test_all_panels_are_written_in_one_commit(refreshed):
    metrics_df, warehouse = refreshed
    assert warehouse.commit_number == 1
    metric_keys = to_tuples(metrics_df.select("panel", "position", "metric"))
    assert len(set(metric_keys)) == len(metric_keys)
    assert {panel for panel, _, _ in metric_keys} == set(PANELS)


def test_overview_refresh_ingests_incrementally_and_overwrites_panels(
    spark, folder, out_dir
):
    folder.log(ORDERS, [make_envelope("c", order(1), 1)])
    first = overview_dashboard_refresh(
        spark, str(folder), now=timestamp_at("10:30"), out_dir=out_dir
    )
    assert ("revenue_per_minute", 1, 10) in to_tuples(first)

    folder.log(
        ORDERS,
        [
            make_envelope("d", {"id": 1}, 2),
            make_envelope("c", order(2, "pending", "4"), 3),
        ],
    )
    later = timestamp_at("10:30") + timedelta(hours=1)
    second = overview_dashboard_refresh(spark, str(folder), now=later, out_dir=out_dir)
    expected = [
        ("payment_success_rate", 1, None),
        ("active_orders", 1, 1),
        ("live_orders", 1, 4),
    ]
    assert_same_rows(second, expected)
    assert_same_rows(overview_from_tables(spark, out_dir, now=later), expected)
