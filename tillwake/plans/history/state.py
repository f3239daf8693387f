"""Current and point-in-time snapshots of the shop tables."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import timestamp_lit, to_year_month
from tillwake.operators.frames import union_by_name
from tillwake.operators.versions import latest_rows, get_rows_as_of, latest_version_agg
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import ORDERS, PAYMENTS
from tillwake.sources.warehouse import Table, Warehouse, replace

DEFAULT_LOOKBACK = timedelta(minutes=5)

ORDER_CHANGES_BY_MONTH = Table(
    "order_changes",
    ORDERS.stored_columns,
    month_of="event_time",
    sort_by=("order_id", "event_time", "_version"),
)

_ORDER_COLUMNS = ("order_id", *ORDERS.columns, "_version")
_CHANGE_COLUMNS = ("op", "status", "total_amount", "is_deleted")


def latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment, including tombstones."""
    return latest_rows(open_shop(spark, data_dir).versions(PAYMENTS), PAYMENTS.key)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the source orders table."""
    return open_shop(spark, data_dir).current(ORDERS).select(*_ORDER_COLUMNS)


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = TABLES_LOADED_AT - DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return a point-in-time snapshot of the orders table from changes captured up to ``at``."""
    versions = open_shop(spark, data_dir).versions(ORDERS)
    return get_rows_as_of(versions, ORDERS.key, at).select(*_ORDER_COLUMNS)


def state_now_vs_past(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    look_back: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compare current order counts by status with those ``look_back`` ago (default five minutes)."""
    counts = compare_status_snapshots(open_shop(spark, data_dir), now, look_back)
    return counts.orderBy("snapshot", F.asc_nulls_last("status"))


def recent_order_history(
    spark: SparkSession, data_dir: str, *, n: int = 30
) -> DataFrame:
    """Return the ``n`` latest order changes, including deletes and ignoring redeliveries."""
    return get_latest_changes(open_shop(spark, data_dir), n).drop("_version")


def read_history_since(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = TABLES_LOADED_AT - timedelta(days=1),
    out_dir: str | None = None,
) -> DataFrame:
    """Write all order changes partitioned by event month, then read those at or after ``start``."""
    changes = open_shop(spark, data_dir).changes(ORDERS)
    warehouse = Warehouse.for_output(spark, out_dir, "read_history_since")
    committed = warehouse.commit([replace(ORDER_CHANGES_BY_MONTH, changes)])
    event_month = to_year_month("event_time").alias("event_month")
    recent_changes = committed.read_since(ORDER_CHANGES_BY_MONTH, start)
    return recent_changes.select(
        "order_id", "_version", "event_time", event_month, *_CHANGE_COLUMNS
    )


def compare_status_snapshots(
    shop: ShopSnapshot, now: datetime, look_back: timedelta
) -> DataFrame:
    """Count orders by ``snapshot`` (current or past) and ``status``.

    If an ingest job maintains the current counts, only orders changed since the past snapshot are
    read.
    """
    cutoff = now - look_back
    past_label = f"{look_back / timedelta(minutes=1):g} minutes ago"
    if not shop.maintains_orders:
        return _count_snapshot_statuses(shop.versions(ORDERS), cutoff, past_label)
    changed_counts = _count_snapshot_statuses(
        shop.histories(ORDERS, cutoff, by="event_time"), cutoff, past_label
    )
    sign = F.when(F.col("snapshot") == past_label, 1).otherwise(-1)
    reverse_deltas = changed_counts.withColumns(
        {"orders": sign * F.col("orders"), "snapshot": F.lit(past_label)}
    )
    current_counts = shop.status_counts().withColumn(
        "snapshot", F.explode(F.lit(["current", past_label]))
    )
    grouped = union_by_name([current_counts, reverse_deltas]).groupBy(
        "snapshot", "status"
    )
    return grouped.agg(F.sum("orders").alias("orders")).filter(F.col("orders") > 0)


def get_latest_changes(shop: ShopSnapshot, n: int) -> DataFrame:
    """Return the ``n`` latest order changes by first capture time."""
    latest_changes = (
        shop.changes(ORDERS, by="event_time")
        .orderBy(*latest_changes_ordering())
        .limit(n)
    )
    return latest_changes.select("order_id", "event_time", *_CHANGE_COLUMNS, "_version")


def latest_changes_ordering() -> list[Column]:
    """Return the sort expressions that order changes newest first."""
    return [F.desc("event_time"), F.desc("_version"), F.desc("order_id")]


def _count_snapshot_statuses(
    versions: DataFrame, cutoff: datetime, past_label: str
) -> DataFrame:
    """Count orders by status now and as of ``cutoff``, resolving both states in the same shuffle."""
    past_state = latest_version_agg(
        "status", among=F.col("event_time") <= timestamp_lit(cutoff)
    )
    states = F.create_map(
        F.lit("current"), latest_version_agg("status"), F.lit(past_label), past_state
    )
    return (
        versions.groupBy("order_id")
        .agg(states.alias("states"))
        .select(F.explode("states").alias("snapshot", "state"))
        .filter(F.col("state.is_deleted") == 0)
        .groupBy("snapshot", "state.status")
        .agg(F.count("*").alias("orders"))
    )
