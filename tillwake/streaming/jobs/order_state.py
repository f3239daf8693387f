"""Incremental aggregates over the latest state of each order, with support for retractions.

Each batch looks up the stored state of its orders, subtracts it from the totals and adds the new
state. The stored state is required because a delete event may contain only the order ID.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwake.shop.order_state import ORDER_STATE, REVENUE_CORRECTIONS, STATUS_COUNTS
from tillwake.shop.tables import FACT_ORDERS
from tillwake.streaming.ingest import Ingest
from tillwake.streaming.state import state_rollup_sink

FUNNEL_STREAM = Ingest(
    "stream_order_funnel",
    [FACT_ORDERS],
    [state_rollup_sink(ORDER_STATE, STATUS_COUNTS)],
)
NET_REVENUE_STREAM = Ingest(
    "stream_net_revenue",
    [FACT_ORDERS],
    [state_rollup_sink(ORDER_STATE, REVENUE_CORRECTIONS)],
)


def stream_order_funnel(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the count and total value of non-deleted orders by status."""
    return STATUS_COUNTS.read(FUNNEL_STREAM.catch_up(spark, data_dir, out_dir))


def stream_net_revenue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain settled revenue per minute, adjusted for cancellations, updates and deletes."""
    return REVENUE_CORRECTIONS.read(
        NET_REVENUE_STREAM.catch_up(spark, data_dir, out_dir)
    )
