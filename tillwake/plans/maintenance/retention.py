"""Version expiry that preserves point-in-time queries from the retention horizon onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.operators.frames import union_by_name
from tillwake.operators.versions import expire_versions
from tillwake.shop.data import open_shop, version_table
from tillwake.shop.defaults import RETENTION_HORIZON
from tillwake.shop.schema import SOURCES
from tillwake.sources.warehouse import Warehouse, replace


def expire_old_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: datetime = RETENTION_HORIZON,
    out_dir: str | None = None,
) -> DataFrame:
    """Rewrite the five versioned tables, keeping each key's state at ``horizon`` and later rows.

    Returns the retained rows. All five tables are committed atomically. ``out_dir`` can be used as
    the ``data_dir`` for reports, or for another run of this job with a later horizon.
    """
    shop = open_shop(spark, data_dir)
    tables = {
        source: version_table(source) for source in SOURCES if not source.insert_only
    }
    committed = Warehouse.for_output(spark, out_dir, "expire_old_versions").commit(
        replace(table, expire_versions(shop.versions(source), source.key, horizon))
        for source, table in tables.items()
    )
    return union_by_name(
        committed.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(source.key).alias("id"),
            "_version",
            "event_time",
            "op",
            "is_deleted",
            "rows_expired",
        )
        for source, table in tables.items()
    )
