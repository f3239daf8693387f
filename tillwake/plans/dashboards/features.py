"""Analyst dashboard: trailing windows, funnels, distinct counts, rollups and time travel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwake.functions.numbers import to_money
from tillwake.functions.times import is_at_or_after
from tillwake.operators.frames import union_by_name
from tillwake.plans.dashboards.panels import Panel, publish_panels
from tillwake.plans.history import state
from tillwake.plans.reports import customers, orders, payments, revenue
from tillwake.session import truncate_lineage, run_in_parallel
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import ORDERS
from tillwake.shop.tables import PAYMENT_STATUS_HOURLY, REVENUE_PER_MINUTE
from tillwake.sources.warehouse import Warehouse


def feature_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Atomically refresh the ten analyst panels from a single snapshot of the stored tables.

    Returns one row per displayed value, with its panel, row position, row label and metric.
    """
    warehouse = Warehouse.for_output(spark, out_dir, "feature_dashboard_refresh")
    published = publish_panels(
        warehouse, build_feature_panels(open_shop(spark, data_dir), now)
    )
    return union_by_name(_unpivot_panel(name, df) for name, df in published.items())


def build_feature_panels(shop: ShopSnapshot, now: datetime) -> list[Panel]:
    """Build the ten panels. Eight derive from three shared DataFrames that are materialized once."""
    hour_ago = now - revenue.HOUR
    spark = shop.versions(ORDERS).sparkSession
    builders = [
        lambda: shop.buckets(REVENUE_PER_MINUTE),
        lambda: shop.current(ORDERS, hour_ago),
        lambda: state.compare_status_snapshots(shop, now, state.DEFAULT_LOOKBACK),
    ]
    buckets, recent_orders, status_counts = run_in_parallel(
        spark, lambda build: truncate_lineage(build()), builders
    )
    last_hour_buckets = buckets.filter(is_at_or_after("minute", hour_ago))
    window_totals = revenue.trailing_totals(
        recent_orders, now, revenue.TRAILING_WINDOWS
    )
    funnel = orders.sort_by_funnel_stage(
        status_counts.filter(F.col("snapshot") == "current")
    )
    payment_buckets = payments.get_latest_status_buckets(
        shop.buckets(PAYMENT_STATUS_HOURLY), 20
    )
    latest_revenue_buckets = revenue.get_latest_revenue_buckets(buckets, 20)

    by_status = F.asc_nulls_last("status")
    by_window_length = F.array_position(
        F.lit(list(revenue.TRAILING_WINDOWS)), F.col("window")
    )
    return [
        Panel(
            "revenue_timeseries", revenue.to_revenue_series(last_hour_buckets), ["time"]
        ),
        Panel("multi_window_metrics", window_totals, [by_window_length]),
        Panel("order_funnel", funnel, ["stage", by_status]),
        Panel("payment_status_recent", payment_buckets, [F.desc("hour"), by_status]),
        Panel(
            "unique_customers_per_minute",
            customers.customers_per_minute(recent_orders),
            ["time"],
        ),
        Panel("distinct_estimates", customers.customer_counts(recent_orders)),
        Panel(
            "rollup_vs_fact",
            revenue.compare_rollup_to_facts(last_hour_buckets, recent_orders),
            [F.desc("source")],
        ),
        Panel("recent_revenue_buckets", latest_revenue_buckets, [F.desc("minute")]),
        Panel("state_now_vs_past", status_counts, ["snapshot", by_status]),
        Panel(
            "recent_order_history",
            state.get_latest_changes(shop, 30),
            state.latest_changes_ordering(),
        ),
    ]


def _unpivot_panel(panel_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a panel's numeric columns into rows, concatenating the other columns as the label."""
    fields = df.drop("position").schema
    metric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    label_columns = [
        F.col(field.name).cast("string")
        for field in fields
        if field.name not in metric_columns
    ]
    return df.select(
        F.lit(panel_name).alias("panel"),
        "position",
        F.concat_ws(" / ", *label_columns).alias("label"),
        *[to_money(F.col(name)).alias(name) for name in metric_columns],
    ).unpivot(["panel", "position", "label"], metric_columns, "metric", "value")
