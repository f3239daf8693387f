"""Payment success rates and fraud signals."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import percent, total
from tillwake.functions.times import truncate_time
from tillwake.operators.bursts import add_trailing_counts
from tillwake.operators.skew import salted_lookup_join
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import (
    ORDERS,
    PAYMENTS,
    SUSPICIOUS_FAILURE_THRESHOLD,
    SUSPICIOUS_FAILURE_WINDOW,
    has_status,
)
from tillwake.shop.tables import PAYMENT_STATUS_HOURLY

DAY = timedelta(hours=24)


def payment_success_hourly(
    spark: SparkSession, data_dir: str, *, n: int = 24
) -> DataFrame:
    """Return the latest ``n`` hourly success rates, null where no payment succeeded or failed."""
    return _get_latest_hours(
        open_shop(spark, data_dir).buckets(PAYMENT_STATUS_HOURLY), n
    )


def payment_success_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    span: timedelta = DAY,
) -> DataFrame:
    """Return the overall success rate for hourly buckets starting at or after ``now - span``."""
    buckets = open_shop(spark, data_dir).buckets(PAYMENT_STATUS_HOURLY, now - span)
    return overall_success_rate(buckets)


def payment_status_recent(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the latest ``n`` rows of payment counts and amounts by hour and status."""
    return get_latest_status_buckets(
        open_shop(spark, data_dir).buckets(PAYMENT_STATUS_HOURLY), n
    )


def failed_payment_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = SUSPICIOUS_FAILURE_THRESHOLD,
    span: timedelta = SUSPICIOUS_FAILURE_WINDOW,
    include_deleted: bool = True,
) -> DataFrame:
    """Flag customers with at least ``min_failures`` failed payments, all within ``span``.

    Timestamps are truncated to the minute for comparison. A single old failure masks a later
    burst; ``failed_payment_bursts`` does not have this limitation. Deleted payments are included
    by default because an order is usually purged after its payment fails.
    """
    shop = open_shop(spark, data_dir)
    payments = shop.last_known(PAYMENTS) if include_deleted else shop.current(PAYMENTS)
    failures = with_customer_id(
        shop, payments.filter(has_status("failed")), how="inner"
    )
    failures_by_customer = failures.groupBy("customer_id").agg(
        F.count("*").alias("failed_payments"),
        F.min("created_at").alias("first_failed"),
        F.max("created_at").alias("last_failed"),
    )
    is_within_window = (
        truncate_time("minute", "last_failed")
        <= truncate_time("minute", "first_failed") + span
    )
    flagged = failures_by_customer.filter(
        (F.col("failed_payments") >= min_failures) & is_within_window
    )
    return flagged.orderBy(F.desc("failed_payments"), "customer_id")


def failed_payment_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = SUSPICIOUS_FAILURE_THRESHOLD,
    span: timedelta = SUSPICIOUS_FAILURE_WINDOW,
) -> DataFrame:
    """Return failures whose customer has at least ``min_failures`` in the trailing ``span``."""
    shop = open_shop(spark, data_dir)
    failed_payments = (
        shop.last_known(PAYMENTS)
        .filter(has_status("failed"))
        .dropna(subset="created_at")
    )
    failures = with_customer_id(shop, failed_payments, how="inner")
    failures = failures.select("payment_id", "customer_id", "created_at")
    failures_with_counts = add_trailing_counts(
        failures, "customer_id", "created_at", "payment_id", span
    )
    bursts = failures_with_counts.filter(F.col("in_window") >= min_failures)
    return bursts.withColumnRenamed("in_window", "failures_in_window")


def with_customer_id(shop: ShopSnapshot, payments: DataFrame, how: str) -> DataFrame:
    """Add the last known ``customer_id`` of each payment's order, using an inner or left join."""
    order_customers = shop.last_known(ORDERS).select("order_id", "customer_id").dropna()
    payment_versions = shop.versions(PAYMENTS)
    return salted_lookup_join(
        payments,
        order_customers,
        ["order_id"],
        spread_by=["payment_id"],
        how=how,
        like=payment_versions,
    )


def overall_success_rate(buckets: DataFrame) -> DataFrame:
    """Compute the success rate from total counts rather than by averaging hourly rates."""
    return buckets.agg(_success_rate())


def get_latest_status_buckets(buckets: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` payment status buckets."""
    report = PAYMENT_STATUS_HOURLY.report(buckets)
    return report.orderBy(F.desc("hour"), F.asc_nulls_last("status")).limit(n)


def _get_latest_hours(buckets: DataFrame, n: int) -> DataFrame:
    hourly_rates = buckets.groupBy("hour").agg(
        _count_payments("success").alias("success"),
        _count_payments("failed").alias("failed"),
        _success_rate(),
    )
    return hourly_rates.orderBy(F.desc("hour")).limit(n)


def _count_payments(*statuses: str) -> Column:
    return total(F.when(has_status(*statuses), F.col("payment_count")))


def _success_rate() -> Column:
    return percent(
        _count_payments("success"), _count_payments("success", "failed")
    ).alias("success_rate_pct")
