"""Compaction of the versioned tables between two ingest runs."""

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money
from tillwake.model import ColumnType
from tillwake.operators.frames import union_by_name
from tillwake.operators.versions import latest_rows
from tillwake.session import truncate_lineage, run_in_parallel
from tillwake.shop import tables
from tillwake.shop.defaults import INGEST_PAUSED_AT
from tillwake.sources.change_tables import ChangeTable
from tillwake.sources.merging import (
    estimate_file_count,
    repartition_by_sort_key,
    rewrite_parts,
)
from tillwake.sources.warehouse import Table, Warehouse, TableWrite, replace
from tillwake.streaming.jobs.loading import FULL_INGEST

# The version of each key retained by the last compaction.
COMPACTED_VERSIONS = Table(
    "compacted_versions",
    {
        "table_name": ColumnType.TEXT,
        "id": ColumnType.BIGINT,
        "compacted_version": ColumnType.BIGINT,
    },
)

# Per-table SQL expressions for the report's label and amount columns.
_DISPLAY_COLUMNS = {
    tables.DIM_CUSTOMERS: ("email", "NULL"),
    tables.DIM_PRODUCTS: ("name", "price"),
    tables.FACT_ORDERS: ("status", "total_amount"),
    tables.FACT_ORDER_ITEMS: ("NULL", "revenue"),
    tables.FACT_PAYMENTS: ("status", "amount"),
}


def compact_running_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_at: datetime = INGEST_PAUSED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest up to ``pause_at``, compact the five versioned tables, then resume ingestion.

    Returns the latest row per key, including tombstones, with the version retained by compaction.
    A rerun resumes where the previous run stopped and does not compact again.
    """
    runs = FULL_INGEST.in_two_runs(spark, data_dir, out_dir, pause_at)
    paused_warehouse = next(runs)
    if not paused_warehouse.has(COMPACTED_VERSIONS):
        compact(paused_warehouse, tables.VERSIONED_TABLES)
    warehouse = next(runs)
    latest = union_by_name(
        latest_rows(table.read_contenders(warehouse), table.source.key).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.source.key).alias("id"),
            "_version",
            "is_deleted",
            F.expr(label).cast(ColumnType.TEXT).alias("label"),
            to_money(F.expr(amount)).alias("amount"),
        )
        for table, (label, amount) in _DISPLAY_COLUMNS.items()
    )
    return latest.join(warehouse.read(COMPACTED_VERSIONS), ["table_name", "id"], "left")


def compact(warehouse: Warehouse, change_tables: Iterable[ChangeTable]) -> Warehouse:
    """Compact each table to one row per key in a single commit, without changing query results.

    Tombstones are retained so that a late-arriving version cannot restore a deleted key. Older
    versions move to the superseded tables and remain available for history and deduplication.
    """

    def read_latest_versions(table: ChangeTable) -> tuple[ChangeTable, DataFrame]:
        return table, truncate_lineage(
            latest_rows(table.read_contenders(warehouse), table.source.key)
        )

    non_empty_tables = [
        table for table in change_tables if warehouse.parts(table.table)
    ]
    latest_by_table = dict(
        run_in_parallel(warehouse.spark, read_latest_versions, non_empty_tables)
    )
    columns = COMPACTED_VERSIONS.columns
    versions = [
        df.select(F.lit(table.name), table.source.key, "_version").toDF(*columns)
        for table, df in latest_by_table.items()
    ]
    versions_write = replace(
        COMPACTED_VERSIONS,
        union_by_name([warehouse.read(COMPACTED_VERSIONS, []), *versions]),
    )
    table_writes = [
        write
        for table, df in latest_by_table.items()
        for write in _split_superseded_versions(warehouse, table, df)
    ]
    return warehouse.commit([versions_write, *table_writes])


def _split_superseded_versions(
    warehouse: Warehouse, table: ChangeTable, latest: DataFrame
) -> Iterator[TableWrite]:
    parts = warehouse.parts(table.table)
    candidates = table.read_contenders(warehouse)
    superseded = candidates.join(latest, [table.source.key, "_version"], "left_anti")
    yield rewrite_parts(table.table, parts, latest)
    yield TableWrite(
        table.superseded,
        repartition_by_sort_key(
            table.superseded, superseded, estimate_file_count(parts)
        ),
    )
