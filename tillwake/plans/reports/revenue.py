"""Revenue reports.

Most read the per-minute rollup, which aggregates paid order changes by the minute the order was
created. The others count current orders that are settled: paid, shipped or delivered.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money, sum_money, total
from tillwake.functions.times import start_of_day, is_same_day, is_at_or_after
from tillwake.operators.frames import union_by_name
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.data import open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import ORDERS, is_settled
from tillwake.shop.tables import REVENUE_PER_MINUTE

HOUR = timedelta(hours=1)
TRAILING_WINDOWS = {
    "5 minutes": timedelta(minutes=5),
    "15 minutes": timedelta(minutes=15),
    "1 hour": HOUR,
}


def recent_revenue_buckets(
    spark: SparkSession, data_dir: str, *, n: int = 15
) -> DataFrame:
    """Return paid order counts and revenue for the latest ``n`` non-empty minutes."""
    return get_latest_revenue_buckets(
        open_shop(spark, data_dir).buckets(REVENUE_PER_MINUTE), n
    )


def revenue_today(
    spark: SparkSession, data_dir: str, *, now: datetime = TABLES_LOADED_AT
) -> DataFrame:
    """Return the revenue and count of paid orders created on the day of ``now``."""
    buckets = open_shop(spark, data_dir).buckets(REVENUE_PER_MINUTE, start_of_day(now))
    return buckets.filter(is_same_day("minute", now)).agg(
        sum_money("revenue").alias("revenue_today"),
        total("order_count").alias("orders_today"),
    )


def revenue_timeseries(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    span: timedelta = HOUR
) -> DataFrame:
    """Return paid revenue and orders per minute since ``now - span``, omitting empty minutes."""
    return to_revenue_series(
        open_shop(spark, data_dir).buckets(REVENUE_PER_MINUTE, now - span)
    )


def multi_window_metrics(
    spark: SparkSession, data_dir: str, *, now: datetime = TABLES_LOADED_AT
) -> DataFrame:
    """Return settled order counts and revenue over the last 5 minutes, 15 minutes and hour.

    The ``current`` basis counts each order once. The ``versions`` basis counts every settled
    version, showing how much a query would overcount without deduplicating versions.
    """
    shop = open_shop(spark, data_dir)
    start = now - max(TRAILING_WINDOWS.values())
    orders_by_basis = {
        "current": shop.current(ORDERS, start),
        "versions": shop.changes(ORDERS, start).filter(is_not_deleted()),
    }
    return union_by_name(
        trailing_totals(orders, now, TRAILING_WINDOWS).select(
            F.lit(basis).alias("basis"), "*"
        )
        for basis, orders in orders_by_basis.items()
    )


def rollup_vs_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    span: timedelta = HOUR
) -> DataFrame:
    """Compare order counts and revenue since ``now - span`` between the rollup and fact table.

    The totals can differ because the rollup never retracts cancelled orders.
    """
    shop = open_shop(spark, data_dir)
    return compare_rollup_to_facts(
        shop.buckets(REVENUE_PER_MINUTE, now - span), shop.current(ORDERS, now - span)
    )


def get_latest_revenue_buckets(buckets: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` revenue buckets."""
    return REVENUE_PER_MINUTE.report(buckets).orderBy(F.desc("minute")).limit(n)


def to_revenue_series(buckets: DataFrame) -> DataFrame:
    """Convert revenue buckets to a time series in chronological order."""
    return buckets.select(
        F.col("minute").alias("time"),
        to_money(F.col("revenue")).alias("revenue"),
        F.col("order_count").alias("orders"),
    ).orderBy("time")


def trailing_totals(
    orders: DataFrame, now: datetime, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Aggregate the settled ``orders`` created within each trailing window in a single pass."""
    window_structs = []
    for name, span in windows.items():
        is_within_window = is_at_or_after("created_at", now - span)
        revenue = sum_money(F.when(is_within_window, F.col("total_amount")))
        window_structs.append(
            F.struct(F.lit(name), F.count_if(is_within_window), revenue)
        )
    totals = orders.filter(is_settled()).agg(F.array(*window_structs).alias("lines"))
    return totals.select(F.inline("lines").alias("window", "orders", "revenue"))


def compare_rollup_to_facts(buckets: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Return one totals row for the revenue buckets and one for that period's settled orders."""
    rollup_totals = buckets.agg(
        F.lit("pre_aggregated_table").alias("source"),
        total("order_count").alias("orders"),
        sum_money("revenue").alias("revenue"),
    )
    fact_totals = current_orders.filter(is_settled()).agg(
        F.lit("fact_table_scan").alias("source"),
        F.count("*").alias("orders"),
        sum_money("total_amount").alias("revenue"),
    )
    return rollup_totals.unionByName(fact_totals)
