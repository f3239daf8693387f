"""Skew-aware window calculations that distribute hot keys across tasks.

A window partitioned by key sorts all of a key's rows in one task. Here, hot keys are first range
partitioned into slices at sampled split points. The window runs within each slice, each slice is
aggregated to one summary row, and a second window over the summaries computes the carry-over from
the other slices. Results do not depend on the split points, and only hot keys are split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwake.functions.logic import all_of
from tillwake.operators.skew import SkewSample, null_safe_broadcast_join

_SLICE = "_slice"

# A transform that adds columns computed over the given window.
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation over a key's rows that can be computed per slice and then combined.

    Attributes:
        value: The input expression, evaluated for each row.
        along: The window function, applied first to rows and then to slice summaries.
        summary: Aggregates a slice's values and sort keys into a single value.
        combine: Merges the result from a row's own slice with that from the other slices.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> WindowCalculation:
    """Sum ``value`` over the preceding rows; the first row gets 0."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_frame(window)), F.lit(0)
        ),
        summary=lambda v, sort_key: F.sum(v),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def sum_overall(value: Column) -> WindowCalculation:
    """Sum ``value`` over all rows of the key."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.sum(v).over(_unbounded_frame(window)),
        summary=lambda v, sort_key: F.sum(v),
        combine=lambda local, overall: F.coalesce(overall, local),
    )


def max_before(value: Column) -> WindowCalculation:
    """Compute the maximum ``value`` over the preceding rows."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.max(v).over(_preceding_frame(window)),
        summary=lambda v, sort_key: F.max(v),
        combine=F.greatest,
    )


def min_before(value: Column) -> WindowCalculation:
    """Compute the minimum ``value`` over the preceding rows."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.min(v).over(_preceding_frame(window)),
        summary=lambda v, sort_key: F.min(v),
        combine=F.least,
    )


def last_before(value: Column) -> WindowCalculation:
    """Get the last non-null ``value`` in the preceding rows. Wrap it in a struct to keep nulls."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowCalculation:
    """Get the next row's ``value``, which must never be null."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.lead(v).over(window),
        summary=F.min_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A per-key window, ordered ascending with nulls first, that splits hot keys into slices.

    Rows with equal sort keys cannot be split across slices, so deduplicate before a scan.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None = None
    slice_number: Column | None = None

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SkewAwareWindow:
        """Sample split points from ``df``: the rows to scan, or a cheaper, similar table."""
        projected = df.select(*keys, *order_by)
        points = _compute_split_points(
            SkewSample.of(projected), keys, order_by
        ).collect()
        if not points:
            return cls(keys, order_by)

        points_json = F.lit(f"[{','.join(point['_json'] for point in points)}]")
        boundaries = F.sort_array(F.from_json(points_json, ArrayType(projected.schema)))
        is_hot_key = all_of(
            _null_safe_isin(key, {point[key] for point in points}) for key in keys
        )
        slice_index = _bisect_right(boundaries, len(points), F.struct(*keys, *order_by))
        return cls(
            keys, order_by, is_hot_key, F.when(is_hot_key, slice_index).otherwise(0)
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so deduplication and scans share one shuffle."""
        return df.repartition(*self.keys) if self.is_cut is None else df

    def scan(self, df: DataFrame, **outputs: WindowCalculation) -> DataFrame:
        """Add a column per named calculation. Successive scans of one window share one shuffle."""
        if self.is_cut is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {n: calc.along(calc.value, window) for n, calc in outputs.items()}
            )

        carry_cols = {name: f"_inherited_{name}" for name in outputs}
        sort_key = F.struct(*self.order)
        joined = self.in_slices(
            df,
            within=lambda rows, window: rows.withColumns(
                {n: calc.along(calc.value, window) for n, calc in outputs.items()}
            ),
            summary={
                carry_cols[n]: calc.summary(calc.value, sort_key)
                for n, calc in outputs.items()
            },
            across=lambda summaries, window: summaries.withColumns(
                {
                    carry_cols[n]: calc.along(F.col(carry_cols[n]), window)
                    for n, calc in outputs.items()
                }
            ),
        )
        results = {
            n: calc.combine(F.col(n), F.col(carry_cols[n]))
            for n, calc in outputs.items()
        }
        return joined.withColumns(results).drop(*carry_cols.values())

    def in_slices(
        self,
        df: DataFrame,
        within: WindowTransform,
        summary: Mapping[str, Column],
        across: WindowTransform,
    ) -> DataFrame:
        """Apply ``within`` to each slice, aggregate it, and apply ``across`` to a key's summaries.

        Each slice's summary columns are joined back to its rows, and are null for unsplit keys.
        """
        slice_keys = list(self.keys)
        if self.is_cut is not None:
            slice_keys.append(_SLICE)
            df = (
                df if _SLICE in df.columns else df.withColumn(_SLICE, self.slice_number)
            )
        windowed = within(df, Window.partitionBy(*slice_keys).orderBy(*self.order))
        summaries = (
            windowed.filter(F.lit(False) if self.is_cut is None else self.is_cut)
            .groupBy(*slice_keys)
            .agg(*[value.alias(name) for name, value in summary.items()])
        )
        carry_over = across(
            summaries, Window.partitionBy(*self.keys).orderBy(slice_keys[-1])
        )
        return null_safe_broadcast_join(windowed, carry_over, slice_keys)


def _compute_split_points(
    sample: SkewSample, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pick a split point every ``per_slice`` sampled rows of a key, so at most one per slice."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    points = sample.rows.withColumn("_rank", rank).filter(
        F.col("_rank") % sample.per_slice == 0
    )
    return points.select(*keys, F.to_json(F.struct(*keys, *order_by)).alias("_json"))


def _null_safe_isin(key: str, values: set) -> Column:
    in_values = F.col(key).isin(sorted(values - {None}))
    return in_values | F.col(key).isNull() if None in values else in_values


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc)

    steps = [2**bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
