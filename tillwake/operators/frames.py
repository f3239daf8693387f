"""DataFrame helpers for unions and row ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies a row number limit of up to 1,000 both before and after the shuffle. Each map
    task therefore emits at most ``n`` rows per group, so no task receives all of a large group.
    Unlike an aggregate over whole rows, this also allows column pruning.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1).drop("position")


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position`` column. Uses a single partition, so only suits small reports."""
    ordered = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if order_by
        else df.coalesce(1)
    )
    return ordered.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
