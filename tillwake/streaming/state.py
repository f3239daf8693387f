"""Streaming state tables whose update cost scales with batch size rather than table size."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.model import VERSION_COLUMNS, SourceTable
from tillwake.operators.frames import union_by_name
from tillwake.operators.rollups import WEIGHT, Rollup, with_weight
from tillwake.operators.versions import PRECEDENCE_COLUMNS, last_known_rows, latest_rows
from tillwake.sources.warehouse import Table, Warehouse, TableWrite, append
from tillwake.streaming.changes import BatchChanges
from tillwake.streaming.ingest import Sink
from tillwake.streaming.runner import BatchContext


@dataclass(frozen=True, eq=False)
class RevisionTable:
    """A set of rows stored as revisions: weight 1 inserts a row and weight -1 retracts it.

    Storage is append-only. Opposite weights cancel out on read and during compaction. The first
    column is the lookup key.
    """

    name: str
    columns: Mapping[str, str]
    timed_by: str | None = None

    @cached_property
    def table(self) -> Table:
        key = (next(iter(self.columns)),)
        columns = {**self.columns, WEIGHT: "bigint"}
        return Table(
            self.name,
            columns,
            sort_by=key,
            merge=self._net,
            timed_by=self.timed_by,
            ranged=key,
        )

    def read(self, warehouse: Warehouse, start: datetime | None = None) -> DataFrame:
        """Return the current rows, optionally from ``start`` onward if ``timed_by`` is set."""
        return self._net(warehouse.read_since(self.table, start)).drop(WEIGHT)

    def lookup(
        self, batch: BatchContext, keys: DataFrame, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys``.

        A ``pending`` revision is treated as committed, and all rows it inserts are also returned.
        """
        revisions = batch.lookup(self.table, keys)
        if pending is not None:
            revisions = revisions.unionByName(pending)
        return self._net(revisions).filter(F.col(WEIGHT) > 0).drop(WEIGHT)

    def revision(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Build a revision that retracts the ``before`` rows and inserts the ``after`` rows."""
        inserts = after.select(*self.columns)
        retractions = before.select(*self.columns)
        return with_weight(inserts, 1).unionByName(with_weight(retractions, -1))

    def _net(self, revisions: DataFrame) -> DataFrame:
        net_weights = revisions.groupBy(*self.columns).agg(F.sum(WEIGHT).alias(WEIGHT))
        return net_weights.filter(F.col(WEIGHT) != 0)


@dataclass(frozen=True, eq=False)
class LatestState:
    """Selected columns of the latest change for each key of a source table.

    Attributes:
        ignore_deletes: Keep a key's last known row instead of its delete marker.
    """

    name: str
    source: SourceTable
    values: tuple[str, ...]
    ignore_deletes: bool = False
    timed_by: str | None = None

    @cached_property
    def rows(self) -> RevisionTable:
        column_types = {**self.source.stored_columns, **VERSION_COLUMNS}
        names = (self.source.key, *self.values, *PRECEDENCE_COLUMNS)
        return RevisionTable(
            self.name, {name: column_types[name] for name in names}, self.timed_by
        )

    def advance(self, changes: BatchChanges) -> DataFrame:
        """Return the revision that updates each key in the batch to its new state."""
        key, batch = self.source.key, changes.batch
        changed_keys = changes.accepted.select(key)
        before = candidates = batch.for_lookups(self.rows.lookup(batch, changed_keys))
        if changes.withdrawn is not None:
            # The stored state may be based on a retracted copy, so recompute these keys.
            retracted_keys = changes.withdrawn.select(key).distinct()
            candidates = union_by_name(
                [
                    before.join(retracted_keys, key, "left_anti"),
                    changes.earlier(retracted_keys),
                ]
            )
        select_latest = last_known_rows if self.ignore_deletes else latest_rows
        after = select_latest(union_by_name([changes.accepted, candidates]), key)
        return batch.keep(self.rows.revision(before, after))


def state_rollup_sink(state: LatestState, *rollups: Rollup) -> Sink:
    """Create a sink that updates ``state`` and appends the signed deltas to ``rollups``."""

    def sink(
        _batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
    ) -> Iterator[TableWrite]:
        if changes[state.source].arrived:
            revision = state.advance(changes[state.source])
            yield append(state.rows.table, revision)
            yield from (
                append(rollup.table, rollup.partial(revision)) for rollup in rollups
            )

    return sink
