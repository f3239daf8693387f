"""Helpers for corpus tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.sources.parquet import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
