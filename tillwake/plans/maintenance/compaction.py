"""Compaction jobs that reduce a table's size while preserving its logical state."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import truncate_time
from tillwake.operators.versions import compact_versions
from tillwake.shop.data import open_shop
from tillwake.shop.schema import ORDER_ITEMS, PRODUCTS
from tillwake.shop.tables import PRODUCT_SALES_DAILY
from tillwake.sources.merging import merge_table
from tillwake.sources.warehouse import Table, Warehouse, replace

COMPACTED_PRODUCTS = Table(
    "products_compacted", PRODUCTS.stored_columns, sort_by=("id",)
)

# The product sales rollup, with a count of the partial aggregates in each bucket.
BACKFILLED_SALES = dataclasses.replace(
    PRODUCT_SALES_DAILY, name="product_sales_backfill", count="partials"
)


def compact_product_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the product versions to one row per product, retaining tombstones.

    Every sale writes a product version, so this table benefits most from compaction. The input is
    not modified, and the output table is replaced atomically.
    """
    compacted = compact_versions(
        open_shop(spark, data_dir).versions(PRODUCTS), PRODUCTS.key
    )
    warehouse = Warehouse.for_output(spark, out_dir, "compact_product_versions")
    return warehouse.publish(COMPACTED_PRODUCTS, compacted)


def merge_rollup_partials(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the product sales rollup in hourly batches, then merge it to one row per bucket."""
    changes = open_shop(spark, data_dir).changes(ORDER_ITEMS)
    hourly_aggregates = BACKFILLED_SALES.partial(
        changes, truncate_time("hour", "event_time")
    )
    partials = hourly_aggregates.withColumn("partials", F.lit(1).cast("bigint"))
    table = BACKFILLED_SALES.table
    warehouse = Warehouse.for_output(spark, out_dir, "merge_rollup_partials")
    backfilled = warehouse.commit([replace(table, partials)])
    merged = BACKFILLED_SALES.report(merge_table(backfilled, table).read(table))
    return merged.select("day", "product_id", "units_sold", "revenue", "partials")
