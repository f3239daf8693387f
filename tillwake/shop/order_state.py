"""The latest state of each order, and aggregates over that state that support retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.functions.numbers import ACCUMULATOR_MONEY_TYPE
from tillwake.functions.times import truncate_time, to_epoch_millis
from tillwake.model import ColumnType
from tillwake.operators.rollups import Rollup
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.schema import ORDERS, is_settled
from tillwake.streaming.state import LatestState, state_rollup_sink


def _non_deleted_orders(states: DataFrame) -> DataFrame:
    return states.filter(is_not_deleted()).withColumnRenamed("total_amount", "amount")


def _non_deleted_orders_by_hour(states: DataFrame) -> DataFrame:
    orders_with_hour = states.filter(is_not_deleted()).withColumn(
        "hour", truncate_time("hour", "created_at")
    )
    return orders_with_hour.withColumn("hour_millis", to_epoch_millis("hour"))


def _settled_orders(states: DataFrame) -> DataFrame:
    return states.filter(is_not_deleted() & is_settled()).withColumns(
        {
            "minute": truncate_time("minute", "created_at"),
            "revenue": F.col("total_amount"),
        }
    )


ORDER_STATE = LatestState(
    "order_state",
    ORDERS,
    ("status", "total_amount", "created_at"),
    timed_by="created_at",
)
STATUS_COUNTS = Rollup(
    name="order_status_counts",
    keys={"status": ColumnType.TEXT},
    count="orders",
    sums={"amount": ACCUMULATOR_MONEY_TYPE},
    prepare=_non_deleted_orders,
)
REVENUE_CORRECTIONS = Rollup(
    name="net_revenue_corrections",
    keys={"minute": ColumnType.TIME},
    count="orders",
    sums={"revenue": ACCUMULATOR_MONEY_TYPE},
    prepare=_settled_orders,
)

# Current order counts by creation hour and status. Also bounds the scan for the latest n orders.
LIVE_ORDER_COUNTS = Rollup(
    name="live_order_counts",
    keys={"hour_millis": ColumnType.BIGINT, "status": ColumnType.TEXT},
    count="orders",
    sums={},
    prepare=_non_deleted_orders_by_hour,
)

# Lets dashboards count and list current orders without scanning their full version history.
LIVE_ORDERS_SINK = state_rollup_sink(ORDER_STATE, LIVE_ORDER_COUNTS)
