"""Cascading deletes of cancelled orders and their child rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.operators.frames import union_by_name
from tillwake.operators.skew import salted_lookup_join
from tillwake.operators.versions import to_change_records
from tillwake.plans.reports.orders import is_purgeable
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import ORDER_ITEMS, ORDERS, PAYMENTS, VERSION_TABLES
from tillwake.sources.warehouse import Table, Warehouse, replace

# Child tables that an order delete cascades to.
CASCADE_SOURCES = (ORDER_ITEMS, PAYMENTS)

TOMBSTONE_TABLES = {
    source: Table(f"{VERSION_TABLES[source]}_deletes", source.stored_columns)
    for source in (ORDERS, *CASCADE_SOURCES)
}


def purge_cancelled_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Write tombstones for cancelled orders old enough to purge, and for their items and payments.

    Each tombstone holds the full before image in its table's schema, ready to be appended. All
    share one version higher than any stored version, as if written by a single transaction.
    """
    shop = open_shop(spark, data_dir)
    purgeable_orders = truncate_lineage(shop.current(ORDERS).filter(is_purgeable(now)))
    rows_to_delete = {ORDERS: purgeable_orders}
    for child in CASCADE_SOURCES:
        rows_to_delete[child] = salted_lookup_join(
            shop.current(child),
            purgeable_orders.select("order_id"),
            ["order_id"],
            spread_by=[child.key],
            how="left_semi",
            like=shop.versions(child),
        ).select(*child.stored_columns)

    all_versions = union_by_name(
        shop.versions(source).select("_version") for source in rows_to_delete
    )
    next_version = 1 + (all_versions.agg(F.max("_version")).first()[0] or 0)
    committed = Warehouse.for_output(spark, out_dir, "purge_cancelled_orders").commit(
        replace(TOMBSTONE_TABLES[source], to_change_records(df, "d", next_version, now))
        for source, df in rows_to_delete.items()
    )
    return union_by_name(
        committed.read(table).select(
            F.lit(VERSION_TABLES[source]).alias("table_name"),
            F.col(source.key).alias("id"),
            "order_id",
            "_version",
            "event_time",
        )
        for source, table in TOMBSTONE_TABLES.items()
    )
