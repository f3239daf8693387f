"""Reports on order status and fulfillment."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import percent, total
from tillwake.functions.times import to_calendar_date, millis_between, timestamp_lit
from tillwake.operators.frames import top_n_per_group
from tillwake.operators.quantiles import group_quantiles
from tillwake.operators.versions import is_not_deleted, latest_version_agg
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import (
    ORDER_STATUSES,
    ORDERS,
    PAYMENTS,
    SETTLED_STATUSES,
    has_status,
)

# Minimum time a cancelled order is retained before it can be purged.
PURGE_DELAY = timedelta(seconds=10)

# Maximum number of entries the shop processes at a time from each work queue.
QUEUE_LIMITS = {"pending_payments": 5, "paid_orders": 3, "cancelled_orders": 2}


def active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted orders, including cancelled ones."""
    return order_count(open_shop(spark, data_dir).status_counts())


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted orders by current status, sorted by funnel stage."""
    return sort_by_funnel_stage(open_shop(spark, data_dir).status_counts())


def order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of non-deleted orders whose current status is ``paid``.

    Orders that have already shipped do not count as paid.
    """
    paid_count = F.count_if(has_status("paid"))
    total_count = F.count("*")
    orders = open_shop(spark, data_dir).current(ORDERS)
    return orders.agg(
        paid_count.alias("paid_orders"),
        total_count.alias("total_orders"),
        percent(paid_count, total_count).alias("conversion_pct"),
    )


def live_orders(spark: SparkSession, data_dir: str, *, n: int = 25) -> DataFrame:
    """Return the ``n`` newest non-deleted orders with their latest status and amount."""
    return _get_latest_orders(open_shop(spark, data_dir), n, include_deleted=False)


def newest_orders_with_deleted(
    spark: SparkSession, data_dir: str, *, n: int = 50
) -> DataFrame:
    """Return the ``n`` newest orders, including deleted ones, with last known status and amount."""
    return _get_latest_orders(open_shop(spark, data_dir), n, include_deleted=True)


def cancel_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate by order creation date, newest first.

    Deleted orders count with their last known status, because most are purged cancellations.
    """
    orders = _aggregate_per_order(
        spark, data_dir, latest_version_agg("status").status.alias("status")
    )
    cancelled_count = F.count_if(has_status("cancelled"))
    total_count = F.count("*")
    daily_rates = orders.groupBy("day").agg(
        cancelled_count.alias("cancelled"),
        total_count.alias("total"),
        percent(cancelled_count, total_count).alias("cancel_rate_pct"),
    )
    return daily_rates.orderBy(F.desc("day"))


def order_lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that were ever paid, shipped, delivered or cancelled, by creation date.

    A later stage implies the earlier ones, so a lost or skipped change does not undercount them.
    """
    stages = {
        "reached_paid": SETTLED_STATUSES,
        "reached_shipped": ("shipped", "delivered"),
        "reached_delivered": ("delivered",),
        "ever_cancelled": ("cancelled",),
    }
    stage_flags = [
        F.bool_or(has_status(*statuses)).alias(stage)
        for stage, statuses in stages.items()
    ]
    by_day = _aggregate_per_order(spark, data_dir, *stage_flags).groupBy("day")
    return by_day.agg(
        F.count("*").alias("created"), *[F.count_if(s).alias(s) for s in stages]
    )


def late_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    deadline: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Report payment-to-dispatch wait times and orders exceeding ``deadline``, by payment date.

    For undispatched orders, the wait is measured up to ``now``. The percentiles are exact.
    """

    def first_time_in_status(*statuses: str) -> Column:
        return F.min(
            F.when(is_not_deleted() & has_status(*statuses), F.col("updated_at"))
        )

    versions = open_shop(spark, data_dir).versions(ORDERS)
    orders = versions.groupBy("order_id").agg(
        latest_version_agg("status").alias("latest"),
        first_time_in_status("paid").alias("paid_at"),
        first_time_in_status("shipped", "delivered").alias("dispatched_at"),
    )
    latest = F.col("latest")
    settled = orders.filter(
        (latest.is_deleted == 0) & latest.status.isin(*SETTLED_STATUSES)
    )
    wait_ms = millis_between(
        F.col("paid_at"), F.coalesce("dispatched_at", timestamp_lit(now))
    )
    wait_s = F.floor(F.greatest(wait_ms, F.lit(0)) / 1000)
    wait_histogram = (
        settled.dropna(subset="paid_at")
        .groupBy(to_calendar_date("paid_at").alias("day"), wait_s.alias("wait_s"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.isnull("dispatched_at")).alias("open"),
        )
    )
    return group_quantiles(
        wait_histogram,
        ["day"],
        "wait_s",
        {"median_wait_s": Fraction(50, 100), "p95_wait_s": Fraction(95, 100)},
        F.sum("count").alias("orders"),
        F.sum("open").alias("undispatched"),
        total(F.when(F.col("wait_s") > deadline.total_seconds(), F.col("count"))).alias(
            "late"
        ),
    )


def oldest_in_status(
    spark: SparkSession, data_dir: str, *, now: datetime = TABLES_LOADED_AT
) -> DataFrame:
    """Return the oldest entries per work queue: payments to settle, orders to ship or purge."""
    shop = open_shop(spark, data_dir)
    payment_queue = F.when(has_status("pending"), "pending_payments")
    shipping_queue = F.when(has_status("paid"), "paid_orders")
    order_queue = shipping_queue.when(is_purgeable(now), "cancelled_orders")
    queue_entries = (
        shop.current(PAYMENTS)
        .select(payment_queue, "payment_id", "created_at")
        .union(shop.current(ORDERS).select(order_queue, "order_id", "updated_at"))
        .toDF("queue", "id", "waiting_since")
        .dropna()
    )
    ranked = top_n_per_group(
        queue_entries, ["queue"], ["waiting_since", "id"], max(QUEUE_LIMITS.values())
    )
    limits = F.map_from_arrays(
        F.lit(list(QUEUE_LIMITS)), F.lit(list(QUEUE_LIMITS.values()))
    )
    next_batch = ranked.filter(F.col("position") <= limits[F.col("queue")])
    return next_batch.select("queue", "position", "id", "waiting_since")


def is_purgeable(now: datetime) -> Column:
    """Check whether an order was cancelled more than ``PURGE_DELAY`` before ``now``."""
    return has_status("cancelled") & (
        F.col("updated_at") < timestamp_lit(now - PURGE_DELAY)
    )


def order_count(status_counts: DataFrame) -> DataFrame:
    """Sum the ``orders`` counts across all statuses."""
    return status_counts.agg(total("orders").alias("latest_orders"))


def sort_by_funnel_stage(status_counts: DataFrame) -> DataFrame:
    """Sort per-status order counts by funnel stage. Unknown statuses share an extra last stage."""
    stage = F.array_position(F.lit(list(ORDER_STATUSES)), F.col("status")).cast("int")
    stage = F.when(stage > 0, stage).otherwise(len(ORDER_STATUSES) + 1)
    with_stage = status_counts.select("status", stage.alias("stage"), "orders")
    return with_stage.orderBy("stage", F.asc_nulls_last("status"))


def latest_orders_ordering() -> list[Column]:
    """Return the sort expressions that list orders newest first."""
    return [F.desc("created_at"), F.desc("order_id")]


def _get_latest_orders(
    shop: ShopSnapshot, n: int, *, include_deleted: bool
) -> DataFrame:
    """Return the ``n`` newest orders, ignoring values from delete markers, which may be empty."""
    latest = latest_version_agg(
        "status", "total_amount", among=is_not_deleted() if include_deleted else None
    )
    created_at = F.max(F.when(is_not_deleted(), F.col("created_at")))
    return (
        shop.versions(ORDERS)
        .groupBy("order_id")
        .agg(latest.alias("row"), created_at.alias("created_at"))
        .filter(F.col("row.is_deleted") == 0)
        .selectExpr(
            "order_id", "row.status", "row.total_amount AS amount", "created_at"
        )
        .orderBy(*latest_orders_ordering())
        .limit(n)
    )


def _aggregate_per_order(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each order's non-delete versions, adding its earliest creation date as ``day``."""
    versions = open_shop(spark, data_dir).versions(ORDERS).filter(is_not_deleted())
    orders = versions.groupBy("order_id").agg(
        F.min(to_calendar_date("created_at")).alias("day"), *aggregates
    )
    return orders.dropna(subset="day")
