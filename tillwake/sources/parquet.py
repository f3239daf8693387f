"""Input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwake.model import to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table with an explicit schema, skipping inference and ignoring undeclared columns."""
    return spark.read.schema(to_ddl(columns)).parquet(table_path(data_dir, name))
