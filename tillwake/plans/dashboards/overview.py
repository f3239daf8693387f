"""Business overview dashboard: ingests the raw change log and publishes five panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money
from tillwake.operators.frames import union_by_name
from tillwake.plans.dashboards.panels import Panel, publish_panels
from tillwake.plans.reports.orders import latest_orders_ordering, order_count
from tillwake.plans.reports.payments import overall_success_rate
from tillwake.plans.reports.products import best_sellers_ordering, get_best_sellers
from tillwake.plans.reports.revenue import to_revenue_series
from tillwake.session import truncate_lineage
from tillwake.shop import tables
from tillwake.shop.data import (
    IngestedShopSnapshot,
    ShopSnapshot,
    count_by_status,
    open_shop,
)
from tillwake.shop.defaults import LOG_ENDS_AT, TABLES_LOADED_AT
from tillwake.shop.order_state import LIVE_ORDERS_SINK
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.ingest import Ingest, rollup_sink

OVERVIEW_INGEST = Ingest(
    "overview_dashboard_refresh",
    tables=[
        tables.DIM_PRODUCTS,
        tables.FACT_ORDERS,
        tables.FACT_ORDER_ITEMS,
        tables.FACT_PAYMENTS,
    ],
    sinks=[
        *(rollup_sink(rollup.source, rollup) for rollup in tables.ROLLUPS),
        LIVE_ORDERS_SINK,
    ],
)

RECENT_ORDERS_LIMIT = 25

# The column that each panel plots; its other columns are labels.
PANEL_VALUE_COLUMNS = {
    "revenue_per_minute": "revenue",
    "payment_success_rate": "success_rate_pct",
    "active_orders": "latest_orders",
    "top_products": "units_sold",
    "live_orders": "amount",
}


def overview_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_ENDS_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest new change log messages, refresh the overview panels and return the plotted values."""
    warehouse = OVERVIEW_INGEST.catch_up(spark, data_dir, out_dir)
    return _refresh_dashboard(IngestedShopSnapshot(warehouse), now, warehouse)


def overview_from_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the overview panels from stored tables and return the plotted values.

    Use this alongside a continuously running ingest job, passing its output as ``data_dir``.
    """
    warehouse = Warehouse.for_output(spark, out_dir, "overview_from_tables")
    return _refresh_dashboard(open_shop(spark, data_dir), now, warehouse)


def build_overview_panels(shop: ShopSnapshot, now: datetime) -> list[Panel]:
    """Build the revenue, payment success, active orders, top products and latest orders panels."""
    revenue = shop.buckets(tables.REVENUE_PER_MINUTE, now - timedelta(hours=1))
    payments = shop.buckets(tables.PAYMENT_STATUS_HOURLY, now - timedelta(hours=24))
    orders = shop.newest_orders(RECENT_ORDERS_LIMIT).selectExpr(
        "order_id", "status", "total_amount AS amount", "created_at"
    )
    if shop.maintains_orders:
        status_counts = shop.status_counts()
    else:
        # In this case `orders` holds all non-deleted orders. Materialize it once for both panels.
        orders = truncate_lineage(orders)
        status_counts = count_by_status(orders)
    latest_orders = orders.orderBy(*latest_orders_ordering()).limit(RECENT_ORDERS_LIMIT)
    return [
        Panel("revenue_per_minute", to_revenue_series(revenue), ["time"]),
        Panel("payment_success_rate", overall_success_rate(payments)),
        Panel("active_orders", order_count(status_counts)),
        Panel("top_products", get_best_sellers(shop, now, 10), best_sellers_ordering()),
        Panel("live_orders", latest_orders, latest_orders_ordering()),
    ]


def _refresh_dashboard(
    shop: ShopSnapshot, now: datetime, warehouse: Warehouse
) -> DataFrame:
    published = publish_panels(warehouse, build_overview_panels(shop, now))
    return union_by_name(
        published[name].select(
            F.lit(name).alias("panel"),
            "position",
            to_money(F.col(column)).alias("value"),
        )
        for name, column in PANEL_VALUE_COLUMNS.items()
    )
