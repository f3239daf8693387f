"""Migrate an existing warehouse: backfill its history, then consume the overlapping change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.operators.frames import union_by_name
from tillwake.shop import tables
from tillwake.shop.data import open_shop
from tillwake.shop.schema import VERSION_TABLES
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.jobs.loading import FULL_INGEST

# The columns of each rollup that are reported as its units and its amount.
_ROLLUP_MEASURES = {
    tables.REVENUE_PER_MINUTE: ("order_count", "revenue"),
    tables.PRODUCT_SALES_DAILY: ("units_sold", "revenue"),
    tables.PAYMENT_STATUS_HOURLY: ("payment_count", "total_amount"),
}


def backfill_then_follow(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the full ingest from the stored tables, then consume the log without double counting.

    Returns every bucket of the three rollups and the change count per source. Afterwards,
    ``ingest_all_topics`` can resume from the same ``out_dir``.
    """
    target = Warehouse.for_output(spark, out_dir, "backfill_then_follow")
    FULL_INGEST.backfill(target, open_shop(spark, data_dir).changes)
    warehouse = FULL_INGEST.catch_up(spark, data_dir, target.root)
    rollup_dfs = [
        rollup.read(warehouse).select(
            F.lit(rollup.name).alias("table_name"),
            F.col(rollup.period).cast(ColumnType.TIME).alias("bucket"),
            *[key for key in rollup.keys if key != rollup.period],
            F.col(units_column).alias("units"),
            F.col(amount_column).alias("amount"),
        )
        for rollup, (units_column, amount_column) in _ROLLUP_MEASURES.items()
    ]
    count_dfs = [
        table.read(warehouse).agg(
            F.lit(VERSION_TABLES[source]).alias("table_name"),
            F.count("*").alias("units"),
        )
        for source, table in tables.PRIMARY_TABLES.items()
    ]
    report_df = union_by_name([*rollup_dfs, *count_dfs])
    return report_df.select(
        "table_name", "bucket", "product_id", "status", "units", "amount"
    )
