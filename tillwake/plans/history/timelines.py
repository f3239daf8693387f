"""Change history of orders, prices and customers, and as-of joins of facts to that history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money, sum_money
from tillwake.operators.temporal import (
    as_of_join,
    daily_totals,
    label_transitions,
    build_validity_intervals,
)
from tillwake.operators.versions import is_not_deleted, latest_version_agg
from tillwake.shop.data import open_shop
from tillwake.shop.defaults import FIRST_DAY, TABLES_LOADED_AT
from tillwake.shop.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, is_settled
from tillwake.sources.warehouse import Table, Warehouse

STATUS_INTERVALS = Table("order_status_intervals", sort_by=("order_id", "valid_from"))
PRICE_HISTORY = Table("product_price_history", sort_by=("product_id", "valid_from"))


def order_status_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each order's status validity intervals (SCD Type 2) for point-in-time lookups."""
    versions = open_shop(spark, data_dir).versions(ORDERS)
    intervals = build_validity_intervals(versions, "order_id", "status").drop(
        "previous"
    )
    warehouse = Warehouse.for_output(spark, out_dir, "order_status_intervals")
    return warehouse.publish(STATUS_INTERVALS, intervals)


def product_price_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each product's list price validity intervals, ignoring stock-only updates."""
    versions = (
        open_shop(spark, data_dir)
        .versions(PRODUCTS)
        .withColumnRenamed("id", "product_id")
    )
    intervals = build_validity_intervals(versions, "product_id", "price")
    history = intervals.withColumn(
        "price_change", to_money(F.col("price") - F.col("previous"))
    )
    warehouse = Warehouse.for_output(spark, out_dir, "product_price_history")
    return warehouse.publish(PRICE_HISTORY, history.drop("previous"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of order statuses, including skips and reversals."""
    versions = open_shop(spark, data_dir).versions(ORDERS)
    status_label = F.when(is_not_deleted(), F.col("status")).otherwise("(deleted)")
    transitions = label_transitions(versions, "order_id", status_label, start="(new)")
    grouped = transitions.groupBy(
        F.col("before").alias("from_status"), F.col("after").alias("to_status")
    )
    return grouped.agg(
        F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def daily_status_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = TABLES_LOADED_AT.date(),
) -> DataFrame:
    """Return end-of-day order counts and total amounts by status."""
    versions = open_shop(spark, data_dir).versions(ORDERS)
    snapshots = daily_totals(
        versions, "order_id", "status", "total_amount", first_day, last_day
    )
    return snapshots.withColumnRenamed("keys", "orders").withColumn(
        "amount", to_money(F.col("amount"))
    )


def item_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-deleted order item to its list price at sale time and compute the discount."""
    shop = open_shop(spark, data_dir)
    items = (
        shop.versions(ORDER_ITEMS)
        .groupBy("order_item_id")
        .agg(
            latest_version_agg("product_id", "unit_price").alias("row"),
            F.min("event_time").alias("sold_at"),
        )
        .filter(F.col("row.is_deleted") == 0)
        .select("order_item_id", "row.product_id", "sold_at", "row.unit_price")
    )
    items_with_price = as_of_join(
        items,
        shop.versions(PRODUCTS).withColumnRenamed("price", "list_price"),
        fact_key="order_item_id",
        foreign_key="product_id",
        at="sold_at",
        key="id",
        column="list_price",
    )
    return items_with_price.withColumn(
        "discount", to_money(F.col("list_price") - F.col("unit_price"))
    )


def revenue_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly settled revenue by the customer's country at order time."""
    shop = open_shop(spark, data_dir)
    settled_orders = (
        shop.current(ORDERS).filter(is_settled()).dropna(subset="created_at")
    )
    orders_with_country = as_of_join(
        settled_orders.select("order_id", "customer_id", "created_at", "total_amount"),
        shop.versions(CUSTOMERS),
        fact_key="order_id",
        foreign_key="customer_id",
        at="created_at",
        key="id",
        column="country",
    )
    return orders_with_country.groupBy(
        F.trunc("created_at", "month").alias("month"), "country"
    ).agg(F.count("*").alias("orders"), sum_money("total_amount").alias("revenue"))
