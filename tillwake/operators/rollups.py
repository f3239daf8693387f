"""Additive rollups: partial aggregates per bucket, written with each load and merged on read."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.logic import any_of
from tillwake.functions.numbers import ACCUMULATOR_MONEY_TYPE, to_money, total
from tillwake.sources.warehouse import Table, Warehouse

# Optional column on a rollup's input: 1 adds the row and -1 retracts it.
WEIGHT = "weight"


def with_weight(df: DataFrame, weight: int) -> DataFrame:
    """Add a weight column that marks the rows as additions (1) or retractions (-1)."""
    return df.withColumn(WEIGHT, F.lit(weight).cast("bigint"))


@dataclass(frozen=True, eq=False)
class Rollup:
    """Defines a row count and sums per bucket, for both batch and streaming queries.

    Attributes:
        name: The table that stores the partial aggregates.
        keys: The grouping columns that identify a bucket, with their types.
        count: The name of the row count column.
        sums: The columns to sum, with their result types.
        prepare: Filters the input and derives the key and sum columns.
    """

    name: str
    keys: Mapping[str, str]
    count: str
    sums: Mapping[str, str]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def table(self) -> Table:
        columns = {**self.keys, **self._measures}
        return Table(self.name, columns, sort_by=tuple(self.keys), merge=self.merge)

    @property
    def _measures(self) -> dict[str, str]:
        return {self.count: "bigint", **self.sums}

    def partial(self, df: DataFrame, *load_cols: Column) -> DataFrame:
        """Compute partial aggregates per bucket, also grouping by ``load_cols`` if given."""
        weight = F.col(WEIGHT) if WEIGHT in df.columns else None
        deltas = {name: F.col(name) for name in self.sums} | {self.count: F.lit(1)}
        if weight is not None:
            deltas = {name: value * weight for name, value in deltas.items()}
        grouped = (self.prepare(df) if self.prepare else df).groupBy(
            *self.keys, *load_cols
        )
        sums = [
            total(deltas[name]).cast(dtype).alias(name)
            for name, dtype in self._measures.items()
        ]
        return grouped.agg(*sums).select(*self.keys, *self._measures)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Sum partial aggregates per bucket, dropping buckets whose measures are all zero."""
        merged = partials.groupBy(*self.keys).agg(
            *[F.sum(n).alias(n) for n in self._measures]
        )
        return merged.filter(any_of(F.col(name) != 0 for name in self._measures))

    def report(self, buckets: DataFrame) -> DataFrame:
        """Cast the money columns of merged buckets to the type used in reports."""
        money_cols = [
            name for name, dtype in self.sums.items() if dtype == ACCUMULATOR_MONEY_TYPE
        ]
        return buckets.withColumns({name: to_money(F.col(name)) for name in money_cols})

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored partial aggregates and merge them into a report."""
        return self.report(self.merge(warehouse.read(self.table)))
