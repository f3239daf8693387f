"""Append-only tables with one row per accepted change.

A stored change is *retracted* when a duplicate with an earlier log position arrives late. Its
position is recorded in a small table that readers anti-join against until a merge deletes the row.

Compaction moves all but the latest version of each key into a separate *superseded* table.
Current-state readers skip that table; all other readers see the union of both.
"""

import dataclasses
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame

from tillwake.model import VERSION_COLUMNS, ColumnType, SourceTable
from tillwake.operators.frames import union_by_name
from tillwake.sources.change_log import LOG_COLUMNS, LOG_POSITION_KEY
from tillwake.sources.warehouse import Table, Warehouse

POSITION_COLUMNS = {name: LOG_COLUMNS[name] for name in LOG_POSITION_KEY}

# Stored with every change to trace it back to its source message.
PROVENANCE_COLUMNS = {
    **POSITION_COLUMNS,
    "appended_at": ColumnType.TIME,
    "lsn": ColumnType.BIGINT,
    "ts_ms": ColumnType.BIGINT,
}

RETRACTIONS = Table(
    "withdrawn_copies",
    {**POSITION_COLUMNS, "_version": ColumnType.BIGINT},
    ranged=("log_offset",),
)


def read_accepted(
    warehouse: Warehouse, *tables: Table, start: datetime | None = None
) -> DataFrame:
    """Read and union the given change tables, excluding retracted rows."""
    df = union_by_name(warehouse.read_since(table, start) for table in tables)
    if not warehouse.parts(RETRACTIONS):
        return df
    accepted_df = df.join(
        warehouse.read(RETRACTIONS), list(RETRACTIONS.columns), "left_anti"
    )
    return accepted_df.select(*df.columns)


@dataclass(frozen=True, eq=False)
class ChangeTable:
    """Storage layout for the accepted changes of one source.

    Attributes:
        derived: Additional columns to store, mapped to functions that build their expressions.
    """

    name: str
    source: SourceTable
    sort_by: tuple[str, ...]
    month_of: str | None = None
    timed_by: str | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @cached_property
    def table(self) -> Table:
        columns = {
            **self.source.stored_columns,
            **VERSION_COLUMNS,
            **PROVENANCE_COLUMNS,
        }
        stats_columns = tuple(
            c
            for c, dtype in columns.items()
            if dtype is ColumnType.BIGINT and c != "_version"
        )
        return Table(
            self.name,
            columns,
            self.month_of,
            self.sort_by,
            timed_by=self.timed_by,
            ranged=stats_columns,
        )

    @cached_property
    def superseded(self) -> Table:
        return dataclasses.replace(self.table, name=f"{self.name}_superseded")

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add any derived columns missing from ``df``."""
        missing = {
            name: build_expr()
            for name, build_expr in self.derived.items()
            if name not in df.columns
        }
        return df.withColumns(missing) if missing else df

    def read(self, warehouse: Warehouse, start: datetime | None = None) -> DataFrame:
        """Read the accepted changes, optionally from ``start`` onward (requires a time column)."""
        superseded_tables = (
            [self.superseded] if warehouse.parts(self.superseded) else []
        )
        return self.with_derived(
            read_accepted(warehouse, self.table, *superseded_tables, start=start)
        )

    def read_contenders(
        self, warehouse: Warehouse, start: datetime | None = None
    ) -> DataFrame:
        """Read candidates for each key's latest version: rows kept by compaction, plus later batches."""
        return self.with_derived(read_accepted(warehouse, self.table, start=start))
