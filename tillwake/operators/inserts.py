"""Helpers for bulk insert-if-not-exists on a natural key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwake.operators.frames import union_by_name
from tillwake.operators.skew import salted_lookup_join, get_shuffle_partitions


def classify_import_lines(
    lines: DataFrame, existing: DataFrame, natural_key: str, is_invalid: Column
) -> DataFrame:
    """Add the ``outcome`` of inserting each line into a table in ``line_id`` order.

    A line is ``rejected`` if it is invalid, ``exists`` if its key is already in the table,
    ``repeated`` if an earlier valid line has the same key, and otherwise ``inserted``.
    """
    all_keys = union_by_name(
        [
            lines.filter(~is_invalid).select(natural_key, "line_id"),
            existing.select(natural_key, F.lit(True).alias("_taken")),
        ]
    )
    key_summary = all_keys.groupBy(natural_key).agg(
        F.min("line_id").alias("_first_line"), F.max("_taken").alias("_taken")
    )
    incoming_keys = key_summary.filter(F.col("_first_line").isNotNull())
    outcome = (
        F.when(is_invalid, "rejected")
        .when(F.col("_taken"), "exists")
        .when(F.col("line_id") > F.col("_first_line"), "repeated")
        .otherwise("inserted")
    )
    joined = salted_lookup_join(
        lines, incoming_keys, [natural_key], spread_by=["line_id"]
    )
    return joined.select(*lines.columns, outcome.alias("outcome"))


def assign_surrogate_keys(
    lines: DataFrame, key: str, natural_key: str, id_offset: int
) -> DataFrame:
    """Assign each line an id greater than ``id_offset``. ``natural_key`` must be unique.

    Lines are hashed into buckets that are numbered independently and interleaved. The ids are
    nearly consecutive and stable across task retries, and no single task numbers all the lines.
    """
    num_buckets = get_shuffle_partitions(lines)
    bucket = F.pmod(F.xxhash64(natural_key), F.lit(num_buckets))
    index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    return lines.withColumn(key, index * num_buckets + bucket + (id_offset + 1))
