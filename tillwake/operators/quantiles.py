"""Exact quantiles for groups of any size."""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.operators.running import SkewAwareWindow, sum_before, sum_overall
from tillwake.session import truncate_lineage


def group_quantiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    *aggregates: Column,
) -> DataFrame:
    """Compute the nearest-rank quantile of ``value_col`` per group for each named probability.

    ``histogram`` has one row per group and value, with its ``count``. Spark's exact percentile
    holds a group's values in one task's memory; this uses skew-aware cumulative counts instead.
    Any additional ``aggregates`` over the histogram are computed in the same pass.
    """
    histogram = truncate_lineage(histogram)
    count = F.col("count")
    ranked = SkewAwareWindow.over(histogram, group_by, [value_col]).scan(
        histogram, _below=sum_before(count), _all=sum_overall(count)
    )

    def quantile_agg(q: Fraction) -> Column:
        reaches_rank = (F.col("_below") + count) * q.denominator >= F.col(
            "_all"
        ) * q.numerator
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantiles = [quantile_agg(q).alias(name) for name, q in probabilities.items()]
    return ranked.groupBy(*group_by).agg(*aggregates, *quantiles)


def overall_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[Fraction], bucket_width: float
) -> list:
    """Compute nearest-rank quantiles over all of ``df``, or an empty list if it has no rows.

    Reads ``df`` twice: counts per value bucket locate each quantile, then only those buckets are
    ranked. The counts are collected to the driver, so ``value`` must not span too many buckets.
    """
    bucketed = df.select(
        F.floor(value / bucket_width).alias("band"), value.alias("value")
    )
    bucket_counts = sorted(bucketed.groupBy("band").count().collect())
    if not bucket_counts:
        return []
    cumulative_counts = list(accumulate((size for _, size in bucket_counts), initial=0))
    targets = []
    for q in probabilities:
        rank = math.ceil(q * cumulative_counts[-1])
        index = bisect_left(cumulative_counts, rank) - 1
        targets.append((bucket_counts[index].band, rank - cumulative_counts[index]))

    bucket, count = F.col("band"), F.col("count")
    histogram = (
        bucketed.filter(bucket.isin([b for b, _ in targets]))
        .groupBy("band", "value")
        .count()
    )
    ranked = SkewAwareWindow.over(bucketed, ["band"], ["value"]).scan(
        histogram, below=sum_before(count)
    )
    conditions = [
        (bucket == b) & (F.col("below") + count >= rank) for b, rank in targets
    ]
    return list(
        ranked.agg(
            *[F.min(F.when(cond, F.col("value"))) for cond in conditions]
        ).first()
    )
