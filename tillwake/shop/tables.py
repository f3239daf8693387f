"""The seven tables and three rollups maintained by the ingestion job.

The rollups aggregate changes rather than current rows and never apply retractions. Later
cancellations and deletes are not subtracted, two paid versions of an order count twice, and a
settled payment also remains counted as pending. This makes them cheap to maintain; use the
``net`` jobs for corrected figures.
"""

import dataclasses
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.numbers import ACCUMULATOR_MONEY_TYPE, to_money
from tillwake.functions.times import to_calendar_date, truncate_time
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.rollups import Rollup
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.schema import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    has_status,
    line_amount,
)
from tillwake.sources.change_tables import ChangeTable
from tillwake.sources.warehouse import Table

DIM_CUSTOMERS = ChangeTable("dim_customers", CUSTOMERS, sort_by=("id", "_version"))
DIM_PRODUCTS = ChangeTable("dim_products", PRODUCTS, sort_by=("id", "_version"))
FACT_ORDERS = ChangeTable(
    "fact_orders", ORDERS, sort_by=("order_id", "_version"), month_of="created_at"
)
ORDER_HISTORY = ChangeTable(
    "order_status_history",
    ORDERS,
    sort_by=("order_id", "event_time", "_version"),
    month_of="event_time",
)
FACT_ORDER_ITEMS = ChangeTable(
    "fact_order_items",
    ORDER_ITEMS,
    sort_by=("order_item_id", "_version"),
    timed_by="event_time",
    derived={"revenue": lambda: to_money(line_amount())},
)
FACT_PAYMENTS = ChangeTable(
    "fact_payments", PAYMENTS, sort_by=("payment_id", "_version"), month_of="created_at"
)
FACT_INVENTORY = ChangeTable(
    "fact_inventory_events",
    INVENTORY,
    sort_by=("product_id", "created_at", "event_id"),
    month_of="created_at",
)

# The primary table for each source.
PRIMARY_TABLES = {
    CUSTOMERS: DIM_CUSTOMERS,
    PRODUCTS: DIM_PRODUCTS,
    ORDERS: FACT_ORDERS,
    ORDER_ITEMS: FACT_ORDER_ITEMS,
    PAYMENTS: FACT_PAYMENTS,
    INVENTORY: FACT_INVENTORY,
}
CHANGE_TABLES = (*PRIMARY_TABLES.values(), ORDER_HISTORY)
VERSIONED_TABLES = tuple(
    table for table in PRIMARY_TABLES.values() if not table.source.insert_only
)


@dataclass(frozen=True, eq=False, kw_only=True)
class TimeRollup(Rollup):
    """A rollup of one source's changes whose first grouping key buckets the ``time`` column."""

    source: SourceTable
    time: str

    @property
    def period(self) -> str:
        """Name of the grouping column that holds the bucket start time."""
        return next(iter(self.keys))

    @cached_property
    def table(self) -> Table:
        date_cols = tuple(
            name for name, data_type in self.keys.items() if data_type == "date"
        )
        return dataclasses.replace(
            super().table, month_of=self.period, ranged=date_cols
        )

    def partial(self, df: DataFrame, *loads: Column) -> DataFrame:
        """Compute partial aggregates, excluding changes with a null timestamp."""
        return super().partial(df.dropna(subset=self.time), *loads)


def _paid_orders(changes: DataFrame) -> DataFrame:
    return changes.filter(is_not_deleted() & has_status("paid")).withColumns(
        {
            "minute": truncate_time("minute", "created_at"),
            "revenue": F.col("total_amount"),
        }
    )


def _sold_items(changes: DataFrame) -> DataFrame:
    # Items have no timestamp, so use CDC event time. Unlike processing time, it is replay-safe.
    return changes.filter(is_not_deleted()).withColumns(
        {
            "day": to_calendar_date("event_time"),
            "units_sold": F.col("quantity"),
            "revenue": line_amount(),
        }
    )


def _payment_status_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(is_not_deleted()).withColumns(
        {"hour": truncate_time("hour", "created_at"), "total_amount": F.col("amount")}
    )


REVENUE_PER_MINUTE = TimeRollup(
    name="agg_revenue_per_minute",
    keys={"minute": ColumnType.TIME},
    count="order_count",
    sums={"revenue": ACCUMULATOR_MONEY_TYPE},
    prepare=_paid_orders,
    source=ORDERS,
    time="created_at",
)
PRODUCT_SALES_DAILY = TimeRollup(
    name="agg_product_sales_daily",
    keys={"day": "date", "product_id": ColumnType.BIGINT},
    count="item_changes",
    sums={"units_sold": ColumnType.BIGINT, "revenue": ACCUMULATOR_MONEY_TYPE},
    prepare=_sold_items,
    source=ORDER_ITEMS,
    time="event_time",
)
PAYMENT_STATUS_HOURLY = TimeRollup(
    name="agg_payment_status_hourly",
    keys={"hour": ColumnType.TIME, "status": ColumnType.TEXT},
    count="payment_count",
    sums={"total_amount": ACCUMULATOR_MONEY_TYPE},
    prepare=_payment_status_changes,
    source=PAYMENTS,
    time="created_at",
)

ROLLUPS = (REVENUE_PER_MINUTE, PRODUCT_SALES_DAILY, PAYMENT_STATUS_HOURLY)
