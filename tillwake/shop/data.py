"""Read access to the shop's data, whether it was ingested by this library or loaded externally."""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import EPOCH, is_at_or_after
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.lookup import KeySet
from tillwake.operators.versions import (
    get_current_rows,
    deduplicate_changes,
    is_not_deleted,
    last_known_rows,
)
from tillwake.session import truncate_lineage
from tillwake.shop.order_state import LIVE_ORDER_COUNTS, ORDER_STATE
from tillwake.shop.schema import ORDERS, SOURCES, VERSION_TABLES
from tillwake.shop.tables import CHANGE_TABLES, PRIMARY_TABLES, TimeRollup
from tillwake.sources.change_tables import ChangeTable
from tillwake.sources.files import Files
from tillwake.sources.parquet import read_table, table_path
from tillwake.sources.warehouse import Table, Warehouse

CREATED_AT_COLUMN = "created_at"

# Largest offset from the Unix epoch that a Python datetime can represent.
_MAX_TIME_SINCE_EPOCH = datetime.max - EPOCH


class ShopSnapshot(ABC):
    """A read-only snapshot of the shop's tables.

    Methods that accept ``start`` return only rows whose timestamp column ``by`` is at or after it.
    Passing ``start`` is much cheaper than filtering the result.
    """

    # Whether current orders and their counts are materialized rather than rebuilt on read.
    maintains_orders = False

    @abstractmethod
    def has(self, source: SourceTable) -> bool:
        """Return whether the source's table can be read."""

    @abstractmethod
    def versions(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        """Return the stored rows, including old versions, delete markers and any duplicates."""

    @abstractmethod
    def changes(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        """Return deduplicated changes or ledger events."""

    def current(self, source: SourceTable, start: datetime | None = None) -> DataFrame:
        """Return the source's current rows. For insert-only sources, every event is current."""
        if source.insert_only:
            return self.changes(source, start)
        if start is None:
            return get_current_rows(self._contenders(source), source.key)
        keys = _build_key_set(self._contenders(source, start), source)
        candidates = keys.narrow(self._near(keys)._contenders(source))
        return get_current_rows(candidates, source.key).filter(
            is_at_or_after(CREATED_AT_COLUMN, start)
        )

    def last_known(self, source: SourceTable) -> DataFrame:
        """Return the last known row for each key, including deleted keys."""
        return last_known_rows(self.versions(source), source.key)

    def histories(
        self, source: SourceTable, start: datetime, by: str = CREATED_AT_COLUMN
    ) -> DataFrame:
        """Return the full history of every key with a row at or after ``start``.

        The result may include other keys. Filtering rows before selecting a key's latest version
        could drop that version and select a stale one, but pruning entire keys is safe. This lets
        a report on the last hour shuffle an hour of data rather than the whole table.
        """
        keys = _build_key_set(self.versions(source, start, by), source)
        return keys.narrow(self._near(keys).versions(source))

    def buckets(self, rollup: TimeRollup, start: datetime | None = None) -> DataFrame:
        """Return one row per rollup bucket, excluding buckets that begin before ``start``."""
        changes = self.changes(rollup.source, start, rollup.time)
        return rollup.partial(changes).filter(is_at_or_after(rollup.period, start))

    def status_counts(self) -> DataFrame:
        """Count current orders by status."""
        return count_by_status(self.current(ORDERS))

    def newest_orders(self, n: int) -> DataFrame:
        """Return current orders, including at least the ``n`` most recently created."""
        return self.current(ORDERS)

    def _contenders(
        self, source: SourceTable, start: datetime | None = None
    ) -> DataFrame:
        """Return candidate rows that include the latest version of every key."""
        return self.versions(source, start)

    def _near(self, keys: KeySet) -> Self:
        """Return this snapshot, optionally pruned to the data that may contain ``keys``."""
        return self


class ParquetShopSnapshot(ShopSnapshot):
    """Snapshot of raw Parquet changes, including redeliveries. Rollups are computed on read."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._opened: dict[SourceTable, DataFrame] = {}

    def has(self, source: SourceTable) -> bool:
        path = table_path(self._data_dir, VERSION_TABLES[source])
        return Files(self._spark, path).exists(path)

    def versions(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        # List each table's files only once so that every read sees the same rows.
        if source not in self._opened:
            self._opened[source] = self._open(source)
        return self._opened[source].filter(is_at_or_after(by, start))

    def changes(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        if source.insert_only:
            # Duplicate ledger events are identical, so it is safe to filter before deduplicating.
            return self.versions(source, start, by).distinct()
        versions = (
            self.versions(source)
            if start is None
            else self.histories(source, start, by)
        )
        return deduplicate_changes(versions, source.key).filter(
            is_at_or_after(by, start)
        )

    def _open(self, source: SourceTable) -> DataFrame:
        table_name = VERSION_TABLES[source]
        columns = source.stored_columns
        return read_table(self._spark, self._data_dir, table_name, columns)


class RewrittenShopSnapshot(ParquetShopSnapshot):
    """Snapshot of raw change tables that were rewritten by a maintenance job."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse

    def has(self, source: SourceTable) -> bool:
        return self._warehouse.has(version_table(source))

    def _open(self, source: SourceTable) -> DataFrame:
        if not self.has(source):
            raise FileNotFoundError(
                f"{self._warehouse.root} lacks {VERSION_TABLES[source]}."
            )
        return self._warehouse.read(version_table(source)).select(
            *source.stored_columns
        )


class IngestedShopSnapshot(ShopSnapshot):
    """Snapshot of an ingested warehouse, with deduplicated changes and materialized rollups."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.maintains_orders = warehouse.has(LIVE_ORDER_COUNTS.table)

    def has(self, source: SourceTable) -> bool:
        """Always return True, since a topic with no changes is read as an empty table."""
        return True

    def versions(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        change_table = self._table(source, by)
        df = change_table.read(
            self._warehouse, start if change_table.table.time == by else None
        )
        return df.filter(is_at_or_after(by, start)).select(*source.stored_columns)

    def changes(
        self,
        source: SourceTable,
        start: datetime | None = None,
        by: str = CREATED_AT_COLUMN,
    ) -> DataFrame:
        return self.versions(source, start, by)

    def buckets(self, rollup: TimeRollup, start: datetime | None = None) -> DataFrame:
        if not self._warehouse.has(rollup.table):
            return super().buckets(rollup, start)
        return rollup.merge(self._warehouse.read_since(rollup.table, start))

    def status_counts(self) -> DataFrame:
        return (
            self._live_orders_by("status")
            if self.maintains_orders
            else super().status_counts()
        )

    def newest_orders(self, n: int) -> DataFrame:
        if not self.maintains_orders:
            return super().newest_orders(n)
        hourly_counts = self._live_orders_by("hour_millis").filter(
            F.col("hour_millis") > 0
        )
        hourly_counts = hourly_counts.orderBy(F.desc("hour_millis")).head(n)
        running_totals = zip(
            hourly_counts, accumulate(row.orders for row in hourly_counts), strict=True
        )
        candidate_starts_ms = (
            row.hour_millis
            for row, running_total in running_totals
            if running_total >= n
        )
        start = next(
            (
                EPOCH + min(timedelta(milliseconds=ms), _MAX_TIME_SINCE_EPOCH)
                for ms in candidate_starts_ms
            ),
            None,
        )
        return ORDER_STATE.rows.read(self._warehouse, start).filter(is_not_deleted())

    def _live_orders_by(self, key: str) -> DataFrame:
        counts = self._warehouse.read(LIVE_ORDER_COUNTS.table).groupBy(key)
        return counts.agg(F.sum("orders").alias("orders")).filter(F.col("orders") > 0)

    def _contenders(
        self, source: SourceTable, start: datetime | None = None
    ) -> DataFrame:
        change_table = self._table(source, CREATED_AT_COLUMN)
        df = change_table.read_contenders(
            self._warehouse,
            start if change_table.month_of == CREATED_AT_COLUMN else None,
        )
        return df.filter(is_at_or_after(CREATED_AT_COLUMN, start)).select(
            *source.stored_columns
        )

    def _near(self, keys: KeySet) -> Self:
        return IngestedShopSnapshot(self._warehouse.near(keys.spans))

    def _table(self, source: SourceTable, by: str) -> ChangeTable:
        """Select a populated table for ``source``, preferring one whose time column is ``by``."""
        populated = [
            t
            for t in CHANGE_TABLES
            if t.source is source and self._warehouse.has(t.table)
        ]
        return (
            [t for t in populated if t.table.time == by]
            or populated
            or [PRIMARY_TABLES[source]]
        )[0]


def open_shop(spark: SparkSession, data_dir: str) -> ShopSnapshot:
    """Open a snapshot of the raw Parquet, ingested or rewritten tables in ``data_dir``."""
    warehouse = Warehouse.open(spark, data_dir)
    if any(warehouse.has(version_table(source)) for source in SOURCES):
        return RewrittenShopSnapshot(warehouse)
    return (
        IngestedShopSnapshot(warehouse)
        if warehouse.commit_number
        else ParquetShopSnapshot(spark, data_dir)
    )


def version_table(source: SourceTable) -> Table:
    """Return the output table for jobs that rewrite a source's raw changes."""
    return Table(VERSION_TABLES[source], source.stored_columns, sort_by=(source.key,))


def count_by_status(orders: DataFrame) -> DataFrame:
    """Count ``orders`` by status."""
    return orders.groupBy("status").agg(F.count("*").alias("orders"))


def read_export(spark: SparkSession, data_dir: str, source: SourceTable) -> DataFrame:
    """Read the full export of a source table from ``source_<name>`` in ``data_dir``."""
    columns = {"id": ColumnType.BIGINT, **source.columns}
    return read_table(spark, data_dir, f"source_{source.name}", columns)


def _build_key_set(df: DataFrame, source: SourceTable) -> KeySet:
    """Build the key set of ``df`` in a single scan."""
    return KeySet.of(truncate_lineage(df.select(source.key)))
