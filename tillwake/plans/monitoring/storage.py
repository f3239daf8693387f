"""Row counts and disk usage of the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.operators.frames import union_by_name
from tillwake.shop.data import open_shop
from tillwake.shop.schema import INVENTORY, ORDERS, PAYMENTS, VERSION_TABLES
from tillwake.shop.tables import PRIMARY_TABLES, REVENUE_PER_MINUTE
from tillwake.sources.warehouse import Table, Warehouse, replace

_SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per table, before deduplication, as a smoke check that data has landed."""
    shop = open_shop(spark, data_dir)
    tables = {
        source.name: shop.versions(source) for source in (ORDERS, PAYMENTS, INVENTORY)
    }
    tables["revenue_buckets"] = shop.buckets(REVENUE_PER_MINUTE)
    return union_by_name(
        df.agg(F.lit(metric).alias("metric"), F.count("*").alias("value"))
        for metric, df in tables.items()
    )


def table_storage_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the six tables in their standard layout and report rows, partitions, files and size."""
    shop = open_shop(spark, data_dir)
    tables = {
        source: Table(name, source.stored_columns, PRIMARY_TABLES[source].month_of)
        for source, name in VERSION_TABLES.items()
    }
    warehouse = Warehouse.for_output(spark, out_dir, "table_storage_stats")
    updated_warehouse = warehouse.commit(
        replace(table, shop.versions(s)) for s, table in tables.items()
    )
    return storage_stats(updated_warehouse, list(tables.values()))


def storage_stats(warehouse: Warehouse, tables: list[Table]) -> DataFrame:
    """Compute each table's storage statistics from its data files, highest row count first."""
    stats = union_by_name(_compute_table_stats(warehouse, table) for table in tables)
    formatted = stats.withColumn("size_on_disk", format_size(F.col("bytes_on_disk")))
    return formatted.orderBy(F.desc("row_count"), "table_name")


def format_size(size: Column) -> Column:
    """Format a byte count in the largest unit that gives at least 1, such as ``1.50 KiB``."""
    formatted = None
    for power, unit in enumerate(_SIZE_UNITS):
        number = F.bround(size / 1024**power, 2).cast("decimal(20,2)").cast("string")
        with_unit = F.concat(number, F.lit(f" {unit}"))
        formatted = (
            with_unit
            if formatted is None
            else F.when(size >= 1024**power, with_unit).otherwise(formatted)
        )
    return formatted


def _compute_table_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    parts = warehouse.parts(table)
    partition_count = len({part.month for part in parts})
    row_count = warehouse.read(table).agg(F.count("*").alias("rows"))
    # The listing skips marker and checksum files and does not read file contents.
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    file_sizes = reader.load([warehouse.path(table, part) for part in parts]).select(
        "length"
    )
    return union_by_name([row_count, file_sizes]).agg(
        F.lit(table.name).alias("table_name"),
        total("rows").alias("row_count"),
        F.lit(partition_count).cast("bigint").alias("partitions"),
        F.count("length").alias("files"),
        total("length").alias("bytes_on_disk"),
    )
