"""Resynchronization of a replica that has drifted from its source, preserving newer changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import timestamp_lit
from tillwake.model import SourceTable
from tillwake.operators.frames import first_per_group
from tillwake.operators.versions import PRECEDENCE_COLUMNS, is_not_deleted, latest_rows
from tillwake.plans.quality.reconciliation import comparable_values
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop, read_export
from tillwake.shop.defaults import EXPORT_LSN, EXPORTED_AT
from tillwake.shop.schema import ORDERS
from tillwake.shop.tables import FACT_ORDERS
from tillwake.sources.warehouse import Table, Warehouse, append
from tillwake.streaming.ingest import with_placeholder_position
from tillwake.streaming.jobs.loading import ORDER_INGEST

# Audit table of all corrections appended to the replica.
ORDER_CORRECTIONS = Table("order_corrections", ORDERS.stored_columns)


def resync_orders_from_export(
    spark: SparkSession,
    data_dir: str,
    *,
    taken_at: datetime = EXPORTED_AT,
    lsn: int = EXPORT_LSN,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert, update and delete orders to reconcile the replica with an export taken at ``lsn``.

    The replica in ``out_dir`` is backfilled from the stored orders and then updated from the log;
    ``ingest_orders`` can resume from it. Returns all corrections for this export, including those
    from earlier runs.
    """

    def read_deduplicated_versions(source: SourceTable) -> DataFrame:
        versions = open_shop(spark, data_dir).versions(source)
        return first_per_group(
            versions, [source.key, "_version"], [*map(F.desc, PRECEDENCE_COLUMNS)]
        )

    target = Warehouse.for_output(spark, out_dir, "resync_orders_from_export")
    ORDER_INGEST.backfill(target, read_deduplicated_versions)
    replica = ORDER_INGEST.catch_up(spark, data_dir, target.root)
    export = read_export(spark, data_dir, ORDERS)
    versions = FACT_ORDERS.read_contenders(replica)
    corrections = truncate_lineage(
        compute_corrections(export, versions, ORDERS, lsn, taken_at)
    )
    committed = replica.commit(
        [
            append(FACT_ORDERS.table, with_placeholder_position(corrections, ORDERS)),
            append(ORDER_CORRECTIONS, corrections),
        ]
    )
    applied_corrections = committed.read(ORDER_CORRECTIONS).filter(
        F.col("_version") == lsn
    )
    return applied_corrections.select("order_id", "op", *ORDERS.columns, "_version")


def compute_corrections(
    export: DataFrame,
    versions: DataFrame,
    source: SourceTable,
    lsn: int,
    taken_at: datetime,
) -> DataFrame:
    """Compute the change records at version ``lsn`` that reconcile ``versions`` with ``export``.

    Keys already at or above that version are skipped. Tombstones carry the key but no row values.
    """
    values = comparable_values(source)
    export_rows = export.select(F.col("id").alias(source.key), values.alias("original"))
    replica_rows = latest_rows(versions, source.key).select(
        source.key, "_version", F.when(is_not_deleted(), values).alias("copy")
    )
    export_values = F.col("original")
    replica_values = F.col("copy")
    return (
        export_rows.join(replica_rows, source.key, "full")
        .filter(
            F.coalesce(F.col("_version") < lsn, F.lit(True))
            & ~export_values.eqNullSafe(replica_values)
        )
        .select(
            source.key,
            "original.*",
            F.lit(lsn).cast("bigint").alias("_version"),
            export_values.isNull().cast("int").alias("is_deleted"),
            F.when(export_values.isNull(), "d")
            .when(replica_values.isNull(), "c")
            .otherwise("u")
            .alias("op"),
            timestamp_lit(taken_at).alias("event_time"),
        )
    )
