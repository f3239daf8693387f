"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new directory and a small numbered
commit file then records which directories were added to or removed from each table::

    <root>/fact_orders/load=<id>/yyyymm=202402/part-....parquet
    <root>/_commits/7.json

Readers replay this commit log, so they never see partial writes. A failed job leaves only
unreferenced directories, and nothing is ever overwritten or deleted. A warehouse supports one
writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import (
    EPOCH,
    as_utc,
    to_year_month,
    is_at_or_after,
    to_epoch_millis,
)
from tillwake.model import to_ddl
from tillwake.session import run_in_parallel, resolve_output_dir
from tillwake.sources.files import Files

MONTH_COLUMN = "yyyymm"
_TASK_COLUMN = "task"

# The time column in epoch milliseconds. Spark skips row groups on numbers, but not on TIMESTAMP_NTZ.
_MILLIS = "_epoch_millis"

# Commit log checkpoint interval: every Nth commit lists all parts, so readers can replay from there.
FULL_LIST_EVERY = 64


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout.

    Attributes:
        name: The table's directory name.
        columns: The declared schema. A write may add columns but not change their types.
        month_of: The time column used for monthly partitioning, if any.
        sort_by: The sort key within each file.
        merge: Compacts any subset of the stored rows into fewer, logically equivalent rows.
        timed_by: The time column for ``read_since``, if the table is not partitioned by one.
        ranged: The numeric or date columns with per-part min/max statistics, used to prune lookups.
        part_per_task: Writes one file-sized part per task, for tables whose rows get replaced.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    timed_by: str | None = None
    ranged: tuple[str, ...] = ()
    part_per_task: bool = False

    @property
    def time(self) -> str | None:
        return self.month_of or self.timed_by


@dataclass(frozen=True)
class Part:
    """A directory of data files, identified by its path relative to the table."""

    folder: str
    month: int | None
    size: int
    ranges: Mapping[str, list] = field(default_factory=dict, compare=False)

    def overlaps(self, column_ranges: Mapping[str, Iterable[tuple]]) -> bool:
        """Return whether this part may contain a row within one of the ranges for every given column."""

        def overlaps_any(low: object, high: object, ranges: Iterable[tuple]) -> bool:
            overlapping = (
                _to_json_value(start) <= high and low <= _to_json_value(end)
                for start, end in ranges
            )
            return low is not None and any(overlapping)

        stats = {
            **self.ranges,
            **({MONTH_COLUMN: [self.month] * 2} if MONTH_COLUMN in self.folder else {}),
        }
        return all(
            overlaps_any(*stats[name], column_ranges[name])
            for name in column_ranges
            if name in stats
        )


@dataclass(frozen=True, eq=False)
class TableWrite:
    """Rows to add to a table, and a predicate selecting the existing parts they replace."""

    table: Table
    rows: DataFrame
    replaces: Callable[[Part], bool] = lambda part: False


def append(table: Table, df: DataFrame) -> TableWrite:
    """Build a write that appends ``df`` to the table."""
    return TableWrite(table, _rebalance_by_month(table, df))


def replace(table: Table, df: DataFrame) -> TableWrite:
    """Build a write that replaces the table's contents with ``df``."""
    return TableWrite(table, _rebalance_by_month(table, df), lambda part: True)


def part_folder() -> Column:
    """Return a column with the ``folder`` of the part each row was read from."""
    path_suffix = F.substring_index("_metadata.file_path", "/load=", -1)
    return F.concat(F.lit("load="), F.substring_index(path_suffix, "/part-", 1)).alias(
        "folder"
    )


def _rebalance_by_month(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid one file per task per month. Skewed months are split."""
    if not table.month_of:
        return df
    return (
        df.withColumn(MONTH_COLUMN, to_year_month(table.month_of))
        .hint("rebalance", MONTH_COLUMN)
        .drop(MONTH_COLUMN)
    )


@dataclass(frozen=True, eq=False)
class Warehouse:
    """A snapshot of all tables under a root directory as of one commit."""

    spark: SparkSession
    root: str
    commit_number: int = 0
    schemas: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    contents: Mapping[str, list[Part]] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the latest snapshot under ``root``, or an empty one if there are no commits."""
        root = root.rstrip("/")
        latest_commit = _find_latest_commit(Files(spark, root), root)
        return cls(
            spark, root, max(latest_commit - 1, 0) // FULL_LIST_EVERY * FULL_LIST_EVERY
        ).newest()

    @classmethod
    def for_output(
        cls, spark: SparkSession, out_dir: str | None, job: str
    ) -> Warehouse:
        """Open the warehouse at ``out_dir``, or a new one in the shared directory."""
        return cls.open(spark, resolve_output_dir(spark, out_dir, job))

    def newest(self) -> Warehouse:
        """Return the latest snapshot by replaying any commits made since this one."""
        files = Files(self.spark, self.root)
        snapshot = self
        while files.exists(path := _commit_path(self.root, snapshot.commit_number + 1)):
            snapshot = snapshot._after(json.loads(files.read_text(path)))
        return snapshot

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return table.name in self.schemas

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts, or an empty list if it was never written."""
        return self.contents.get(table.name, [])

    def near(self, *range_filters: Mapping[str, Iterable[tuple]]) -> Warehouse:
        """Return a view for reading, pruned to the parts that overlap any of ``range_filters``."""
        contents = {
            name: [part for part in parts if any(map(part.overlaps, range_filters))]
            for name, parts in self.contents.items()
        }
        return dataclasses.replace(self, contents=contents)

    def columns(self, table: Table) -> dict[str, str]:
        """Return the table's declared columns, followed by those added through schema evolution."""
        return {**table.columns, **self.schemas.get(table.name, {})}

    def path(self, table: Table, part: Part) -> str:
        return f"{self.root}/{table.name}/{part.folder}"

    def read(self, table: Table, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the table, or only the given parts. Columns missing from older parts read as null."""
        return self._scan(
            table, self.parts(table) if parts is None else parts, self.columns(table)
        )

    def read_since(self, table: Table, start: datetime | None) -> DataFrame:
        """Read rows from ``start`` onward, if given. Older parts are pruned before file listing."""
        if start is None:
            return self.read(table)
        start_utc = as_utc(start)
        millis = (start_utc - EPOCH) // timedelta(milliseconds=1)
        month = start_utc.year * 100 + start_utc.month
        parts = self.near(
            {_MILLIS: [(millis, math.inf)], MONTH_COLUMN: [(month, math.inf)]}
        ).parts(table)
        df = self._scan(table, parts, {**self.columns(table), _MILLIS: "bigint"})
        return df.filter(
            (F.col(_MILLIS) >= millis) & is_at_or_after(table.time, start)
        ).drop(_MILLIS)

    def commit(self, writes: Iterable[TableWrite]) -> Warehouse:
        """Run the writes in parallel, commit them atomically and return the new snapshot.

        Raises ``FileExistsError`` if another writer has committed since this snapshot was opened.
        """
        writes = list(writes)
        if not writes:
            return self
        if len({write.table.name for write in writes}) < len(writes):
            raise ValueError("A commit takes one write per table.")
        changes = dict(run_in_parallel(self.spark, self._store, writes))
        new_snapshot = self._after(changes)
        if self.commit_number % FULL_LIST_EVERY == 0:
            changes = {
                name: _build_commit_entry(new_snapshot.schemas[name], parts, None)
                for name, parts in new_snapshot.contents.items()
            }
        path = _commit_path(self.root, new_snapshot.commit_number)
        Files(self.spark, self.root).publish_text(path, json.dumps(changes))
        return new_snapshot

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read back the committed result."""
        return self.commit([replace(table, df)]).read(table)

    def unlisted_folders(self) -> list[str]:
        """List load directories this snapshot does not reference: replaced, compacted or uncommitted.

        They are safe to delete once no writer is running and no reader holds an older snapshot.
        """
        files = Files(self.spark, self.root)
        unreferenced = []
        for name in files.folders(self.root):
            referenced = {
                part.folder.split("/")[0] for part in self.contents.get(name, [])
            }
            load_dirs = [
                f for f in files.folders(f"{self.root}/{name}") if f.startswith("load=")
            ]
            unreferenced += [
                f"{self.root}/{name}/{load_dir}"
                for load_dir in load_dirs
                if load_dir not in referenced
            ]
        return unreferenced

    def _after(self, changes: Mapping[str, dict]) -> Warehouse:
        schemas = dict(self.schemas)
        contents = dict(self.contents)
        for name, change in changes.items():
            existing_parts = [] if change["removed"] is None else contents.get(name, [])
            removed = set(change["removed"] or ())
            remaining_parts = [
                part for part in existing_parts if part.folder not in removed
            ]
            schemas[name] = change["columns"]
            contents[name] = remaining_parts + [
                Part(**part) for part in change["added"]
            ]
        return Warehouse(
            self.spark, self.root, self.commit_number + 1, schemas, contents
        )

    def _scan(
        self, table: Table, parts: Iterable[Part], columns: Mapping[str, str]
    ) -> DataFrame:
        paths = [self.path(table, part) for part in parts]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).filter("false").selectExpr(*null_exprs)
        # recursiveFileLookup disables partition discovery, so directory names don't become columns.
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _store(self, write: TableWrite) -> tuple[str, dict]:
        table = write.table
        df = write.rows
        columns = self.columns(write.table)
        for name, dtype in df.dtypes:
            if columns.setdefault(name, dtype) != dtype:
                raise TypeError(f"{table.name}.{name} is {columns[name]}, not {dtype}.")
        partition_columns = (
            {MONTH_COLUMN: to_year_month(table.month_of)} if table.month_of else {}
        )
        if table.part_per_task:
            partition_columns[_TASK_COLUMN] = F.spark_partition_id()
        millis_columns = {_MILLIS: to_epoch_millis(table.time)} if table.time else {}
        df = df.withColumns(partition_columns | millis_columns)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        table_dir = f"{self.root}/{table.name}"
        load_dir = f"load={self.commit_number + 1}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_columns).parquet(f"{table_dir}/{load_dir}")

        files, folders = Files(self.spark, table_dir), [load_dir]
        for _ in partition_columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.folders(f"{table_dir}/{parent}")
            ]
        added = [
            Part(name, _parse_partition_month(name), files.size(f"{table_dir}/{name}"))
            for name in folders
        ]
        if table.ranged and added:
            stats_columns = {name: columns[name] for name in table.ranged}
            added = self._with_ranges(
                table, added, stats_columns | dict.fromkeys(millis_columns, "bigint")
            )
        removed = [part.folder for part in self.parts(table) if write.replaces(part)]
        return table.name, _build_commit_entry(columns, added, removed)

    def _with_ranges(
        self, table: Table, parts: list[Part], ranged: dict[str, str]
    ) -> list[Part]:
        """Return the non-empty ``parts`` with min/max statistics for the ``ranged`` columns."""
        min_max = F.struct(
            *[F.array(F.min(name), F.max(name)).alias(name) for name in ranged]
        )
        stats = dict(
            self._scan(table, parts, ranged)
            .groupBy(part_folder())
            .agg(min_max)
            .collect()
        )
        return [
            dataclasses.replace(
                part,
                ranges={
                    c: [*map(_to_json_value, stats[part.folder][c])] for c in ranged
                },
            )
            for part in parts
            if part.folder in stats
        ]


def _build_commit_entry(
    columns: Mapping[str, str], added: list[Part], removed: list[str] | None
) -> dict:
    """Build one table's commit log entry. If ``removed`` is None, all existing parts are removed."""
    return {
        "columns": columns,
        "added": [asdict(part) for part in added],
        "removed": removed,
    }


def _to_json_value(value: object) -> object:
    return value.isoformat() if isinstance(value, date) else value


def _parse_partition_month(folder: str) -> int | None:
    value = folder.partition(f"/{MONTH_COLUMN}=")[2].partition("/")[0]
    return int(value) if value.lstrip("-").isdigit() else None


def _commit_path(root: str, commit_number: int) -> str:
    return f"{root}/_commits/{commit_number}.json"


def _find_latest_commit(files: Files, root: str) -> int:
    """Find the latest commit number. Numbers are contiguous, so exponential search avoids a listing."""

    def is_missing(commit_number: int) -> bool:
        return not files.exists(_commit_path(root, commit_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
