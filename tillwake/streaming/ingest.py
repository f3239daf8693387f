"""CDC ingestion: decode messages, route dead letters, store deduplicated changes and update sinks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwake.functions.logic import any_of
from tillwake.functions.times import to_epoch_millis
from tillwake.model import ColumnType, SourceTable
from tillwake.operators import envelopes
from tillwake.operators.frames import union_by_name
from tillwake.operators.lookup import KeySet
from tillwake.operators.rollups import Rollup
from tillwake.session import truncate_lineage, run_in_parallel
from tillwake.sources.change_log import filter_subscribed_topics
from tillwake.sources.change_tables import (
    PROVENANCE_COLUMNS,
    POSITION_COLUMNS,
    RETRACTIONS,
    ChangeTable,
)
from tillwake.sources.warehouse import Table, Warehouse, TableWrite, append
from tillwake.streaming.changes import BatchChanges, deduplicate_against_stored
from tillwake.streaming.progress import define_message_table, record_progress
from tillwake.streaming.runner import BatchContext, StreamJob

DEAD_LETTERS = define_message_table(
    "dead_letters",
    {
        **POSITION_COLUMNS,
        "appended_at": ColumnType.TIME,
        "reason": ColumnType.TEXT,
        "message": ColumnType.TEXT,
    },
)

# Tracks which sources have been backfilled and how many changes were loaded for each.
BACKFILLS = Table(
    "backfills", {"source": ColumnType.TEXT, "changes": ColumnType.BIGINT}
)

# Maps a batch's changes, keyed by source, to writes to derived tables.
Sink = Callable[
    [BatchContext, Mapping[SourceTable, BatchChanges]], Iterable[TableWrite]
]


def decode_for_storage(
    messages: DataFrame, sources: Sequence[SourceTable]
) -> DataFrame:
    """Decode messages, retaining the raw payload only for dead letters to keep rows narrow."""
    return (
        envelopes.decode_messages(filter_subscribed_topics(messages, sources), sources)
        .withColumn("message", F.when(envelopes.is_dead(), F.col("message")))
        .drop("image", "message_key", "is_json", "has_before", "has_after", "tx_id")
    )


def append_dead_letters(
    distinct_messages: DataFrame, batch: BatchContext
) -> TableWrite:
    """Build a write that appends the dead letters not already stored by a previous batch."""
    dead_letters_df = envelopes.dead_letters(distinct_messages)
    return append(DEAD_LETTERS, batch.unseen_messages(DEAD_LETTERS, dead_letters_df))


def rollup_sink(source: SourceTable, rollup: Rollup) -> Sink:
    """Create a sink that appends partial aggregates to ``rollup`` for each batch of ``source``."""

    def sink(
        _batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
    ) -> Iterator[TableWrite]:
        if changes[source].arrived:
            yield append(rollup.table, rollup.partial(changes[source].signed))

    return sink


@dataclass(frozen=True)
class Ingest(StreamJob):
    """Loads topics into change tables and keeps derived tables in sync with them.

    Attributes:
        tables: The target change tables. Each source's first table is used to detect redeliveries.
        sinks: Additional outputs updated from the same batches, in the same commits.
        monitored: Whether to record consumed messages for progress and lag reporting.
    """

    name: str
    tables: Sequence[ChangeTable]
    sinks: Sequence[Sink] = ()
    monitored: bool = False

    @property
    def sources(self) -> list[SourceTable]:
        return list(dict.fromkeys(table.source for table in self.tables))

    @property
    def change_tables(self) -> list[Table]:
        return [
            stored
            for table in self.tables
            for stored in (table.table, table.superseded)
        ]

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_for_storage(messages, self.sources)

    def writes(
        self, decoded_df: DataFrame, batch: BatchContext
    ) -> Iterator[TableWrite]:
        if self.monitored:
            decoded_df = batch.keep(decoded_df)
            yield from record_progress(decoded_df, batch)
        non_skipped_df = decoded_df.filter(F.col("verdict") != envelopes.SKIPPED)
        messages = batch.keep(
            envelopes.deduplicate_messages(non_skipped_df, self.sources)
        )
        batch_stats = self._outline(messages)
        if any(row.is_dead for row in batch_stats):
            yield append_dead_letters(messages, batch)
        if not all(row.is_dead for row in batch_stats):
            yield from self.store(
                self._settle(messages, batch_stats, batch, displace=True), batch
            )

    def supplement(
        self, decoded_df: DataFrame, batch: BatchContext
    ) -> dict[SourceTable, BatchChanges]:
        """Extract new changes from messages outside the log, without retracting any stored change."""
        usable_df = decoded_df.filter(envelopes.is_usable())
        messages = batch.keep(envelopes.deduplicate_messages(usable_df, self.sources))
        return self._settle(messages, self._outline(messages), batch, displace=False)

    def store(
        self, changes: Mapping[SourceTable, BatchChanges], batch: BatchContext
    ) -> Iterator[TableWrite]:
        """Yield the change table, retraction and sink writes for all sources' deduplicated changes."""
        for table in self.tables:
            if changes[table.source].arrived:
                yield append(
                    table.table, table.with_derived(changes[table.source].accepted)
                )
        retracted_dfs = [
            c.withdrawn for c in changes.values() if c.withdrawn is not None
        ]
        if retracted_dfs:
            yield append(
                RETRACTIONS,
                union_by_name(df.select(*RETRACTIONS.columns) for df in retracted_dfs),
            )
        for sink in self.sinks:
            yield from sink(batch, changes)

    def backfill(
        self, warehouse: Warehouse, read_history: Callable[[SourceTable], DataFrame]
    ) -> Warehouse:
        """Load each source's history, which must be duplicate-free, before consuming the log.

        Each source is loaded once, in its own commit, so an interrupted backfill can resume.
        Historical rows have no log position, so they sort before all messages and are never retracted.
        """
        loaded_sources = {row.source for row in warehouse.read(BACKFILLS).collect()}
        for source in (
            source for source in self.sources if source.name not in loaded_sources
        ):
            if warehouse.parts(self._home(source).table):
                raise ValueError(
                    f"{warehouse.root} has begun on the log; history must come first."
                )
            history_df = truncate_lineage(
                with_placeholder_position(read_history(source), source)
            )
            summary_df = history_df.agg(
                F.lit(source.name).alias("source"), F.count("*").alias("changes")
            )
            with BatchContext(warehouse) as batch:
                changes = {
                    primary.source: BatchChanges(
                        primary, batch, False, warehouse.read(primary.table, [])
                    )
                    for primary in map(self._home, self.sources)
                }
                changes[source] = BatchChanges(
                    self._home(source), batch, True, history_df
                )
                warehouse = warehouse.commit(
                    [*self.store(changes, batch), append(BACKFILLS, summary_df)]
                )
        return warehouse

    def _home(self, source: SourceTable) -> ChangeTable:
        return next(table for table in self.tables if table.source is source)

    def _settle(
        self,
        messages: DataFrame,
        batch_stats: list[Row],
        batch: BatchContext,
        displace: bool,
    ) -> dict[SourceTable, BatchChanges]:
        def deduplicate_source(source: SourceTable) -> tuple[SourceTable, BatchChanges]:
            source_stats = [
                row
                for row in batch_stats
                if row.topic == source.topic and not row.is_dead
            ]
            return source, self._changes(
                source, messages, source_stats, batch, displace
            )

        return dict(
            run_in_parallel(messages.sparkSession, deduplicate_source, self.sources)
        )

    def _outline(self, messages: DataFrame) -> list[Row]:
        """Collect a few summary rows per topic: version ranges and non-null counts of evolved columns.

        LSNs and the capture timestamps used as their fallback have very different magnitudes, so
        each version type gets its own range.
        """
        evolved_columns = {
            name for source in self.sources for name in source.later_columns
        }
        non_null_counts = [
            F.count(envelopes.field_column_name(c, ColumnType.TEXT)).alias(c)
            for c in evolved_columns
        ]
        grouped = messages.groupBy(
            "topic",
            envelopes.is_dead().alias("is_dead"),
            F.col("lsn") == F.col("_version"),
        )
        return grouped.agg(
            F.min("_version").alias("low"),
            F.max("_version").alias("high"),
            F.struct(*non_null_counts).alias("filled"),
        ).collect()

    def _changes(
        self,
        source: SourceTable,
        messages: DataFrame,
        source_stats: list[Row],
        batch: BatchContext,
        displace: bool,
    ) -> BatchChanges:
        primary = self._home(source)
        null_columns = [
            c
            for c in source.later_columns
            if not any(row.filled[c] for row in source_stats)
        ]
        df = envelopes.extract_source_rows(
            messages, source, keep=list(PROVENANCE_COLUMNS)
        ).drop(*null_columns)
        if not source_stats or not batch.stored.parts(primary.table):
            return BatchChanges(primary, batch, bool(source_stats), df)

        def read_candidates(key_set: KeySet) -> DataFrame:
            pruned = batch.stored.near(key_set.spans)
            if source.insert_only:
                return primary.read(pruned)
            # _version comes from one of these two columns. Unlike _version, which mixes them, each
            # increases over time, so they prune all parts and row groups older than the batch.
            columns = ("lsn", "ts_ms")
            ranges = [(row.low, row.high) for row in source_stats]
            in_version_range = any_of(
                F.col(name).between(*bounds) for name in columns for bounds in ranges
            )
            return primary.read(
                pruned.near(*[{name: ranges} for name in columns])
            ).filter(in_version_range)

        dedup_key = [source.key] if source.insert_only else [source.key, "_version"]
        return BatchChanges(
            primary,
            batch,
            True,
            *deduplicate_against_stored(df, read_candidates, dedup_key, displace),
        )


def with_placeholder_position(changes: DataFrame, source: SourceTable) -> DataFrame:
    """Add the ``lsn`` and ``ts_ms`` needed for redelivery detection to changes from outside the log."""
    if source.insert_only:
        return changes
    capture_millis = to_epoch_millis("event_time")
    return changes.withColumns(
        {"lsn": F.nullif("_version", capture_millis), "ts_ms": capture_millis}
    )
