"""Reports on customer lifetime value and distinct customer counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import sum_money, total
from tillwake.functions.times import truncate_time
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import CUSTOMERS, ORDERS, is_settled

HOUR = timedelta(hours=1)

# HyperLogLog precisions (log2 of the bucket count). Standard errors are about 1.6%, 0.8% and 0.3%.
HLL_LOW_PRECISION = 12
HLL_MEDIUM_PRECISION = 14
HLL_HIGH_PRECISION = 17


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the top ``n`` customers by settled order value.

    Customers with the same name and country are aggregated into one row.
    """
    shop = open_shop(spark, data_dir)
    customers = shop.last_known(CUSTOMERS).selectExpr(
        "id AS customer_id", "full_name AS customer", "country"
    )
    return (
        settled_totals_per_customer(shop)
        .join(customers, "customer_id")
        .groupBy("customer", "country")
        .agg(
            sum_money("spent").alias("lifetime_value"),
            F.sum("orders").alias("total_orders"),
        )
        .orderBy(
            F.desc("lifetime_value"), *map(F.asc_nulls_last, ["customer", "country"])
        )
        .limit(n)
    )


def unique_customers_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    span: timedelta = HOUR,
    all_versions: bool = False,
) -> DataFrame:
    """Estimate the number of distinct customers who ordered in each minute of the last ``span``.

    With ``all_versions``, every non-delete version of an order counts as an order event.
    """
    return customers_per_minute(
        _read_recent_orders(spark, data_dir, now - span, all_versions)
    )


def distinct_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    span: timedelta = HOUR,
    all_versions: bool = False,
) -> DataFrame:
    """Count distinct customers in the last ``span``, exactly and with low- and high-precision HLL.

    With ``all_versions``, every non-delete version of an order counts as an order event.
    """
    return customer_counts(
        _read_recent_orders(spark, data_dir, now - span, all_versions)
    )


def settled_totals_per_customer(shop: ShopSnapshot) -> DataFrame:
    """Return each customer's settled order count (``orders``) and total amount (``spent``)."""
    orders = shop.current(ORDERS).filter(is_settled()).dropna(subset="customer_id")
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), total("total_amount").alias("spent")
    )


def customers_per_minute(orders: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct customer count per order creation minute."""
    per_minute = orders.groupBy(
        truncate_time("minute", "created_at").alias("time")
    ).agg(
        _estimate_distinct_customers(HLL_MEDIUM_PRECISION).alias(
            "approx_unique_customers"
        ),
        F.count("*").alias("order_events"),
    )
    return per_minute.orderBy("time")


def customer_counts(orders: DataFrame) -> DataFrame:
    """Return the exact distinct customer count, two HLL estimates and the total row count."""
    # Pre-aggregate: alongside a distinct count, Spark would build both sketches for every customer.
    per_customer = orders.groupBy("customer_id").count()
    return per_customer.agg(
        F.count("customer_id").alias("exact_unique_customers"),
        _estimate_distinct_customers(HLL_LOW_PRECISION).alias("hll_unique_customers"),
        _estimate_distinct_customers(HLL_HIGH_PRECISION).alias(
            "combined_unique_customers"
        ),
        total("count").alias("total_order_events"),
    )


def _estimate_distinct_customers(precision: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision))


def _read_recent_orders(
    spark: SparkSession, data_dir: str, start: datetime, all_versions: bool
) -> DataFrame:
    shop = open_shop(spark, data_dir)
    if all_versions:
        return shop.changes(ORDERS, start).filter(is_not_deleted())
    return shop.current(ORDERS, start)
