"""Exact key lookups in a large table that avoid shuffling the whole table."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from heapq import nlargest
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.logic import all_of, any_of
from tillwake.operators.skew import salted_lookup_join
from tillwake.settings import MAX_BROADCAST_KEYS

# Ids are grouped into log-scale buckets about 0.5% wide, so 64-bit ids need at most about 8,000.
_BANDS_PER_DOUBLING = 128
_MAX_RANGES = 8


@dataclass(frozen=True)
class KeySet:
    """Lookup keys (ids, dates or a ``topic``) with their count and a few covering ranges.

    Ids increase over time, so the ranges prune most of a table's parts and row groups.

    Attributes:
        spans: For each column, ranges that cover all of its values.
        in_range: A range predicate that every key satisfies.
    """

    keys: DataFrame
    count: int
    spans: Mapping[str, list[tuple]]
    in_range: Column

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a key set with ranges per topic, since each topic has its own ids and offsets."""
        topic_cols = [name for name in keys.columns if name == "topic"]
        id_cols = [name for name, dtype in keys.dtypes if dtype == "bigint"]
        bucket_cols = [
            F.floor(F.log2(name) * _BANDS_PER_DOUBLING) for name in id_cols[:1]
        ]
        bounds = F.struct(
            *[F.array(F.min(name), F.max(name)).alias(name) for name in keys.columns]
        )
        bucket_stats = (
            keys.dropna().groupBy(*topic_cols, *bucket_cols).agg(F.count("*"), bounds)
        )

        count, bounds_by_topic = 0, defaultdict(list)
        for *group, size, group_bounds in bucket_stats.collect():
            count += size
            bounds_by_topic[tuple(group[: len(topic_cols)])].append(group_bounds)
        topic_ranges = [
            {
                name: _covering_ranges([group[name] for group in buckets])
                for name in keys.columns
            }
            for buckets in bounds_by_topic.values()
        ]
        spans = {
            name: [span for ranges in topic_ranges for span in ranges[name]]
            for name in keys.columns
        }
        in_range = any_of(
            all_of(
                any_of(F.col(name).between(*span) for span in ranges[name])
                for name in ranges
            )
            for ranges in topic_ranges
        )
        return cls(keys, count, spans, in_range)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` on all key columns. Small key sets are broadcast, others shuffled."""
        candidates = self.narrow(df)
        join_keys = self.keys.columns
        if _can_broadcast(self.keys, self.count):
            return candidates
        return salted_lookup_join(
            candidates,
            self.keys.distinct(),
            join_keys,
            spread_by=df.columns,
            how="left_semi",
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle, keeping all rows of these keys and maybe of some others."""
        candidates = df.filter(self.in_range)
        if _can_broadcast(self.keys, self.count):
            return candidates.join(
                F.broadcast(self.keys), self.keys.columns, "left_semi"
            )
        return candidates


def anti_join_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join ``df`` with at most ``key_count`` keys, shuffling only if too many to broadcast."""
    right = F.broadcast(keys) if _can_broadcast(keys, key_count) else keys
    return df.join(right, keys.columns, "left_anti").select(*df.columns)


def _can_broadcast(keys: DataFrame, key_count: int) -> bool:
    return key_count <= MAX_BROADCAST_KEYS.get(keys.sparkSession)


def _covering_ranges(spans: list[list]) -> list[tuple]:
    """Merge the spans into a few covering ranges, splitting at the widest gaps.

    With a single range, one outlier id such as 0 would make a lookup scan the full history.
    """
    lows = sorted(low for low, _ in spans)
    highs = sorted(high for _, high in spans)
    gaps = [
        (end, start) for end, start in zip(highs, lows[1:], strict=False) if end < start
    ]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [lows[0], *[start for _, start in widest_gaps]]
    ends = [*[end for end, _ in widest_gaps], highs[-1]]
    return list(zip(starts, ends, strict=True))
