"""Order ingestion with additive schema evolution."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.operators.versions import get_current_rows
from tillwake.shop.schema import ORDERS
from tillwake.shop.tables import FACT_ORDERS
from tillwake.streaming.ingest import Ingest

NEW_ORDER_COLUMNS = ("coupon_code", "gift_note")

EVOLVING_ORDERS = dataclasses.replace(
    FACT_ORDERS, source=dataclasses.replace(ORDERS, later_columns=NEW_ORDER_COLUMNS)
)
EVOLVING_INGEST = Ingest("evolve_order_schema", [EVOLVING_ORDERS])


def evolve_order_schema(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest orders and return the current rows with the new coupon code and gift note columns.

    A column is added to the table by the first batch that populates it. Older files are not
    rewritten: the column reads as null, and values are not filled in from other versions.
    """
    versions = EVOLVING_ORDERS.read(EVOLVING_INGEST.catch_up(spark, data_dir, out_dir))
    new_columns = [
        (
            name
            if name in versions.columns
            else F.lit(None).cast(ColumnType.TEXT).alias(name)
        )
        for name in NEW_ORDER_COLUMNS
    ]
    orders = get_current_rows(versions, "order_id")
    return orders.select("order_id", "status", "total_amount", "_version", *new_columns)
