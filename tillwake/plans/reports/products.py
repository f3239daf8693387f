"""Product sales and inventory reports.

Labels come from each product's last known row, so sales of deleted products still have a name.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import sum_money, total
from tillwake.functions.times import to_calendar_date, start_of_day, is_same_day
from tillwake.operators.balances import compute_floored_balances
from tillwake.operators.frames import union_by_name
from tillwake.operators.running import SkewAwareWindow
from tillwake.operators.skew import salted_lookup_join
from tillwake.operators.versions import get_earliest_rows
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import (
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    is_settled,
    line_amount,
)
from tillwake.shop.tables import PRODUCT_SALES_DAILY


def top_products(
    spark: SparkSession, data_dir: str, *, now: datetime = TABLES_LOADED_AT, n: int = 10
) -> DataFrame:
    """Return today's top ``n`` products by units sold, grouped by name and category."""
    return get_best_sellers(open_shop(spark, data_dir), now, n)


def inventory_movement(
    spark: SparkSession, data_dir: str, *, now: datetime = TABLES_LOADED_AT, n: int = 20
) -> DataFrame:
    """Return today's sold, restocked and net units for the ``n`` best-selling product names.

    Sold quantities are negative, and the net change includes adjustments.
    """

    def sum_units(reason: str) -> Column:
        return total(F.when(F.col("reason") == reason, F.col("change_qty")))

    shop = open_shop(spark, data_dir)
    agg_exprs = {
        "sold": sum_units("sale"),
        "restocked": sum_units("restock"),
        "net_change": total("change_qty"),
    }
    return (
        shop.changes(INVENTORY, start_of_day(now))
        .filter(is_same_day("created_at", now))
        .groupBy("product_id")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .join(_get_product_labels(shop), "product_id")
        .groupBy("product")
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
        .orderBy("sold", F.asc_nulls_last("product"))
        .limit(n)
    )


def net_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by day and category from the current items of currently settled orders."""
    shop = open_shop(spark, data_dir)
    settled_orders = shop.current(ORDERS).filter(is_settled())
    order_dates = settled_orders.select(
        "order_id", to_calendar_date("created_at").alias("day")
    ).dropna()
    salt_options = {"spread_by": ["order_item_id"], "like": shop.versions(ORDER_ITEMS)}
    items = salted_lookup_join(
        shop.current(ORDER_ITEMS),
        _get_product_labels(shop),
        ["product_id"],
        **salt_options
    )
    sold_items = salted_lookup_join(
        items, order_dates, ["order_id"], how="inner", **salt_options
    )
    return sold_items.groupBy("day", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        total("quantity").alias("units_sold"),
        sum_money(line_amount()).alias("revenue"),
    )


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's running stock balance after every ledger event.

    The balance is floored at zero and shortfalls are not carried forward. For example, an opening
    stock of 2 followed by changes of -3 and +5 gives balances of 0 and 5.
    """
    events = replay_stock_ledger(open_shop(spark, data_dir)).dropna(subset="event_id")
    return events.select(
        "event_id", "product_id", "created_at", "change_qty", "balance"
    )


def get_best_sellers(shop: ShopSnapshot, now: datetime, n: int) -> DataFrame:
    """Return the top ``n`` (product name, category) pairs by units sold on the day of ``now``."""
    sales = shop.buckets(PRODUCT_SALES_DAILY, start_of_day(now)).filter(
        is_same_day("day", now)
    )
    return (
        sales.join(_get_product_labels(shop), "product_id")
        .groupBy("product", "category")
        .agg(
            total("units_sold").alias("units_sold"),
            sum_money("revenue").alias("revenue"),
        )
        .orderBy(*best_sellers_ordering())
        .limit(n)
    )


def best_sellers_ordering() -> list[Column]:
    """Return the sort order: units sold descending, with product and category as tiebreakers."""
    return [
        F.desc("units_sold"),
        F.asc_nulls_last("product"),
        F.asc_nulls_last("category"),
    ]


def replay_stock_ledger(shop: ShopSnapshot) -> DataFrame:
    """Return the inventory ledger with a running balance per product.

    Each product starts with an opening balance row, which has a null ``event_id`` and takes its
    quantity from the product's earliest version.
    """
    opening_balances = get_earliest_rows(shop.versions(PRODUCTS), "id").select(
        F.col("id").alias("product_id"),
        F.greatest("stock_qty", F.lit(0)).alias("change_qty"),
    )
    required_cols = ["product_id", "change_qty", "created_at"]
    events = shop.changes(INVENTORY).select("event_id", *required_cols).dropna()
    window = SkewAwareWindow.over(
        shop.versions(INVENTORY), ["product_id"], ["created_at", "event_id"]
    )
    return compute_floored_balances(
        union_by_name([events, opening_balances]), window, "change_qty"
    )


def _get_product_labels(shop: ShopSnapshot) -> DataFrame:
    return shop.last_known(PRODUCTS).selectExpr(
        "id AS product_id", "name AS product", "category"
    )
