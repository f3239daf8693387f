"""Additive aggregates. Each batch appends partial sums; late data goes to its event-time bucket."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import ACCUMULATOR_MONEY_TYPE
from tillwake.functions.times import to_calendar_date, to_year_month
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.frames import union_by_name
from tillwake.operators.rollups import Rollup
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.schema import ORDERS
from tillwake.shop.tables import (
    FACT_ORDERS,
    PRIMARY_TABLES,
    PAYMENT_STATUS_HOURLY,
    PRODUCT_SALES_DAILY,
    REVENUE_PER_MINUTE,
    TimeRollup,
)
from tillwake.sources.warehouse import MONTH_COLUMN, Table, TableWrite, append, replace
from tillwake.streaming.changes import BatchChanges
from tillwake.streaming.ingest import Ingest, rollup_sink
from tillwake.streaming.runner import BatchContext

WINDOW_MINUTES = (5, 15, 60)

# A daily HLL sketch has 2^14 registers: 16 KiB at most, and a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def _merge_sketches(summaries: DataFrame, group: Sequence[str] = ("day",)) -> DataFrame:
    return summaries.groupBy(*group).agg(
        F.sum("order_events").alias("order_events"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


SLIDING_REVENUE = Rollup(
    name="agg_sliding_revenue",
    keys={"window_minutes": ColumnType.INT, "window_end": ColumnType.TIME},
    count="orders",
    sums={"revenue": ACCUMULATOR_MONEY_TYPE},
)
DAILY_CUSTOMER_SKETCHES = Table(
    "daily_customer_sketches",
    {"day": "date", "order_events": ColumnType.BIGINT, "sketch": "binary"},
    merge=_merge_sketches,
)


def _update_sliding_revenue(
    _batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
) -> Iterator[TableWrite]:
    """Explode per-minute totals into sliding windows, so fan-out is independent of order volume."""
    minute_totals = REVENUE_PER_MINUTE.partial(changes[ORDERS].signed)
    windows = (
        minute_totals.withColumn(
            "window_minutes", F.explode(F.lit(list(WINDOW_MINUTES)))
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), "window_minutes")))
        .withColumn("window_end", F.col("minute") + F.make_dt_interval(mins="ahead"))
        .withColumnRenamed("order_count", "orders")
    )
    yield append(SLIDING_REVENUE.table, SLIDING_REVENUE.merge(windows))


def _build_daily_sketches(changes: DataFrame) -> DataFrame:
    orders = changes.filter(is_not_deleted() & (F.col("customer_id") != 0))
    return orders.groupBy(to_calendar_date("created_at").alias("day")).agg(
        F.count("*").alias("order_events"),
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def _update_customer_sketches(
    batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
) -> Iterator[TableWrite]:
    """Update the daily sketches. HLL cannot remove values, so days with retractions are rebuilt."""
    orders = changes[ORDERS]
    batch_sketches = _build_daily_sketches(orders.accepted)
    if orders.withdrawn is None:
        yield append(DAILY_CUSTOMER_SKETCHES, batch_sketches)
        return
    affected_dates = orders.withdrawn.select(
        to_calendar_date("created_at"), to_year_month("created_at")
    ).distinct()
    days, months = zip(*affected_dates.collect(), strict=True)
    stored_orders = orders.home.read(
        batch.stored.near({MONTH_COLUMN: [(month, month) for month in months]})
    )
    rebuilt = _build_daily_sketches(
        orders.standing(
            stored_orders.filter(to_calendar_date("created_at").isin(*days))
        )
    )
    unchanged = batch.stored.read(DAILY_CUSTOMER_SKETCHES).filter(
        ~F.col("day").isin(*days)
    )
    yield replace(
        DAILY_CUSTOMER_SKETCHES,
        _merge_sketches(union_by_name([unchanged, rebuilt, batch_sketches])),
    )


def _build_rollup_stream(name: str, rollup: TimeRollup) -> Ingest:
    return Ingest(
        name, [PRIMARY_TABLES[rollup.source]], [rollup_sink(rollup.source, rollup)]
    )


REVENUE_STREAM = _build_rollup_stream("stream_revenue_per_minute", REVENUE_PER_MINUTE)
PRODUCT_SALES_STREAM = _build_rollup_stream(
    "stream_product_sales_daily", PRODUCT_SALES_DAILY
)
PAYMENT_STATUS_STREAM = _build_rollup_stream(
    "stream_payment_status_hourly", PAYMENT_STATUS_HOURLY
)
SLIDING_REVENUE_STREAM = Ingest(
    "stream_sliding_revenue", [FACT_ORDERS], [_update_sliding_revenue]
)
UNIQUE_CUSTOMERS_STREAM = Ingest(
    "stream_unique_customers", [FACT_ORDERS], [_update_customer_sketches]
)


def stream_revenue_per_minute(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the count and revenue of paid order changes, by order creation minute."""
    return REVENUE_PER_MINUTE.read(REVENUE_STREAM.catch_up(spark, data_dir, out_dir))


def stream_product_sales_daily(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain units sold and revenue by product and capture date, regardless of order status."""
    warehouse = PRODUCT_SALES_STREAM.catch_up(spark, data_dir, out_dir)
    return PRODUCT_SALES_DAILY.read(warehouse).drop(PRODUCT_SALES_DAILY.count)


def stream_payment_status_hourly(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the count and total amount of payment changes, by creation hour and status."""
    return PAYMENT_STATUS_HOURLY.read(
        PAYMENT_STATUS_STREAM.catch_up(spark, data_dir, out_dir)
    )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain paid order counts and revenue in 5, 15 and 60-minute windows sliding each minute."""
    return SLIDING_REVENUE.read(
        SLIDING_REVENUE_STREAM.catch_up(spark, data_dir, out_dir)
    )


def stream_unique_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily HLL sketches and estimate distinct customers per day, per month and overall.

    Longer periods union the daily sketches, so a customer with several orders is counted once.
    """
    daily_sketches = UNIQUE_CUSTOMERS_STREAM.catch_up(spark, data_dir, out_dir).read(
        DAILY_CUSTOMER_SKETCHES
    )
    day = F.col("day").cast("string")
    periods = {"day": day, "month": F.substring_index(day, "-", 2), "all": F.lit("all")}
    period_by_grain = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    period_sketches = daily_sketches.select(
        "*", F.explode(period_by_grain).alias("grain", "period")
    )
    merged = _merge_sketches(period_sketches, ["grain", "period"]).filter(
        F.col("order_events") > 0
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_customers")
    return merged.select("grain", "period", "order_events", estimate)
