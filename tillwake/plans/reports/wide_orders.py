"""Orders denormalized with item, payment and customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money
from tillwake.operators.skew import salted_lookup_join
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    has_status,
    line_amount,
)
from tillwake.sources.warehouse import Table, Warehouse

WIDE_ORDERS = Table("order_wide", month_of="created_at", sort_by=("order_id",))


def order_wide_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per current order with its customer, item totals and payment state.

    The table is partitioned by creation month and overwritten on each run.
    """
    shop = open_shop(spark, data_dir)
    customers = shop.current(CUSTOMERS).selectExpr(
        "id AS customer_id", "full_name AS customer", "country"
    )
    wide_orders = salted_lookup_join(
        orders_with_totals(shop),
        customers,
        ["customer_id"],
        spread_by=["order_id"],
        like=shop.versions(ORDERS),
    ).select(
        *[
            "order_id",
            "customer_id",
            "status",
            "total_amount",
            "created_at",
            "customer",
            "country",
        ],
        "item_count",
        "units",
        to_money(F.col("items_amount")).alias("items_amount"),
        "payment_count",
        to_money(F.col("paid_amount")).alias("paid_amount"),
        "last_method",
    )
    return Warehouse.for_output(spark, out_dir, "order_wide_table").publish(
        WIDE_ORDERS, wide_orders
    )


def orders_with_totals(shop: ShopSnapshot) -> DataFrame:
    """Return current orders with the exact totals of their current items and payments.

    Items and payments are each pre-aggregated to one row per order to avoid join fan-out.
    """
    items_by_order = shop.current(ORDER_ITEMS).groupBy("order_id")
    payments_by_order = shop.current(PAYMENTS).groupBy("order_id")
    item_totals = items_by_order.agg(
        F.count("*").alias("item_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("items_amount"),
    )
    payment_totals = payments_by_order.agg(
        F.count("*").alias("payment_count"),
        F.sum(F.when(has_status("success"), F.col("amount"))).alias("paid_amount"),
        F.max_by("method", "payment_id").alias("last_method"),
    )
    metric_cols = [
        "item_count",
        "units",
        "items_amount",
        "payment_count",
        "paid_amount",
    ]
    return (
        shop.current(ORDERS)
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in metric_cols})
    )
