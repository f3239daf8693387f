"""Job that resumes from a stopped consumer's committed offsets."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.operators import envelopes
from tillwake.operators.frames import union_by_name
from tillwake.operators.lookup import KeySet
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import (
    COMMIT_COLUMNS,
    read_committed_offsets,
    filter_subscribed_topics,
)
from tillwake.sources.change_tables import POSITION_COLUMNS, RETRACTIONS, read_accepted
from tillwake.sources.warehouse import Table, TableWrite, append, replace
from tillwake.streaming.changes import deduplicate_against_stored
from tillwake.streaming.progress import (
    BATCH_END_OFFSETS,
    append_batch_end_offsets,
    furthest,
)
from tillwake.streaming.runner import BatchContext, StreamJob

_DEDUP_KEY = ("id", "change_version", "topic")
_HEADER = {
    **POSITION_COLUMNS,
    "id": ColumnType.BIGINT,
    "op": ColumnType.TEXT,
    "_version": ColumnType.BIGINT,
}

# All accepted changes. Only those at or after the starting offsets are delivered.
SEEN_CHANGES = Table(
    "seen_changes",
    {**_HEADER, "change_version": ColumnType.BIGINT},
    sort_by=("topic", "change_version", "id"),
    ranged=("id", "change_version", "log_offset"),
)
DELIVERED_CHANGES = Table(
    "delivered_changes",
    _HEADER,
    sort_by=("topic", "log_offset"),
    ranged=("log_offset",),
)

# The offsets from which the next consumer can resume.
COMMITTED_OFFSETS = Table("consumer_commits", COMMIT_COLUMNS)


@dataclass(frozen=True)
class ResumedReader(StreamJob):
    """Delivers accepted changes starting at the given offsets.

    Attributes:
        offsets: The first unread offset by topic and partition. Unlisted partitions are read from
            the earliest offset.
    """

    offsets: Mapping[tuple[str, int], int]
    name = "resume_from_commits"
    sources = SOURCES
    change_tables = (SEEN_CHANGES, DELIVERED_CHANGES)

    def is_unread(self) -> Column:
        """Return a predicate matching messages that the previous consumer has not read."""
        start_offsets = {
            f"{topic}/{partition}": offset
            for (topic, partition), offset in self.offsets.items()
        }
        offset_map = F.from_json(F.lit(json.dumps(start_offsets)), "map<string,bigint>")
        start_offset = offset_map[F.concat_ws("/", "topic", "partition_no")]
        return F.coalesce(F.col("log_offset") >= start_offset, F.lit(True))

    def decode(self, messages: DataFrame) -> DataFrame:
        change_version = envelopes.change_version(self.sources).alias("change_version")
        decoded = envelopes.decode_messages(
            filter_subscribed_topics(messages, self.sources), self.sources
        )
        return decoded.select(*_HEADER, change_version, "verdict", "appended_at")

    def writes(self, decoded: DataFrame, batch: BatchContext) -> Iterator[TableWrite]:
        def read_seen_changes(keys: KeySet) -> DataFrame:
            return read_accepted(batch.stored.near(keys.spans), SEEN_CHANGES)

        decoded = batch.keep(decoded)
        deduplicated = envelopes.deduplicate_messages(
            decoded.filter(envelopes.is_usable()), self.sources
        )
        accepted = batch.keep(deduplicated.select(*SEEN_CHANGES.columns))
        retracted = None
        if batch.stored.parts(SEEN_CHANGES):
            accepted, retracted = deduplicate_against_stored(
                accepted, read_seen_changes, _DEDUP_KEY
            )
        if retracted is not None:
            yield append(RETRACTIONS, retracted.select(*RETRACTIONS.columns))
        yield append(SEEN_CHANGES, accepted)
        yield append(
            DELIVERED_CHANGES, accepted.filter(self.is_unread()).select(*_HEADER)
        )
        yield append_batch_end_offsets(decoded)


def resume_from_commits(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deliver exactly the changes that a stopped consumer has not seen, and commit new offsets.

    Changes before the starting offsets are also recorded, whenever their files arrive, so that
    their redeliveries are deduplicated. Returns all changes delivered to ``out_dir`` so far.
    """
    committed_offsets = read_committed_offsets(spark, data_dir, SOURCES)
    reader = ResumedReader(
        {
            (row.topic, row.partition_no): row.committed_offset
            for row in committed_offsets.collect()
        }
    )
    warehouse = reader.catch_up(spark, data_dir, out_dir)

    # Files may arrive out of order, so offsets are only safe to commit once all files are stored.
    end_offsets = furthest(
        union_by_name([committed_offsets, warehouse.read(BATCH_END_OFFSETS)])
    )
    warehouse.commit([replace(COMMITTED_OFFSETS, end_offsets)])
    return read_accepted(warehouse, DELIVERED_CHANGES)
