"""Hot key detection and salted joins for skewed data.

One customer, product or placeholder id can account for a third of a table. Such keys are detected
from a bounded sample, which only affects how rows are distributed across tasks, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.functions.logic import all_of
from tillwake.settings import MIN_SLICE_ROWS

_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class SkewSample:
    """A sample in which ``per_slice`` rows represent one slice, a fraction of a task's input."""

    rows: DataFrame
    per_slice: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Sample at most about 640,000 rows from ``df``."""
        num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(df), _MAX_SLICES)
        slice_size = max(
            MIN_SLICE_ROWS.get(df.sparkSession), math.ceil(df.count() / num_slices)
        )
        per_slice = min(_SAMPLES_PER_SLICE, slice_size)
        return cls(df.sample(per_slice / slice_size, seed=0), per_slice)


def null_safe_broadcast_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a broadcast ``lookup`` table using null-safe equality.

    ``lookup`` must have at most a few rows per slice, which bounds its size for any input.
    """
    aliases = {name: f"_bounded_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    joined = df.join(F.broadcast(lookup.withColumnsRenamed(aliases)), condition, "left")
    return joined.drop(*aliases.values())


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, salting only the hot keys.

    Spark's skew join optimisation does not apply when the dimension is the direct output of a
    deduplication, which is always the case here.

    Args:
        spread_by: Fact columns that vary within a join key; their hash determines the salt.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        like: A table with a similar key distribution to ``facts`` that is cheaper to sample.
    """
    sample = SkewSample.of((facts if like is None else like).select(*on))
    num_slices = F.ceil(F.count("*") / sample.per_slice).alias("_salts")
    # There is at most one hot key per slice. Collect them so both join sides use the same set.
    hot_keys_arrow = (
        sample.rows.groupBy(*on).agg(num_slices).filter(F.col("_salts") > 1).toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return facts.join(dimension, list(on), how)

    hot_keys = facts.sparkSession.createDataFrame(hot_keys_arrow)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = null_safe_broadcast_join(facts, hot_keys, on).select(
        *facts.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("_salt")
    )
    salted_dimension = null_safe_broadcast_join(dimension, hot_keys, on).select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted_facts.join(salted_dimension, [*on, "_salt"], how).drop("_salt")
