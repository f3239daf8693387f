"""Run a job over the change log, one micro-batch at a time.

Late data is always accepted, so there are no watermarks, and state lives in stored tables rather
than in executors. All writes from a batch are committed atomically. Jobs deduplicate against
stored data by content, so replaying a batch after a crash is idempotent.
"""

import dataclasses
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwake.functions.times import as_utc, is_at_or_after
from tillwake.model import SourceTable
from tillwake.operators.lookup import KeySet, anti_join_keys
from tillwake.session import configured, truncate_lineage, resolve_output_dir
from tillwake.sources.change_log import LOG_POSITION_KEY, stream_messages
from tillwake.sources.files import Files
from tillwake.sources.merging import merge_small_parts
from tillwake.sources.warehouse import Table, Warehouse, TableWrite

# Lets AQE choose the partition count of cached data based on its size. Read at persist time.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# The jobs ship no code artifacts, so a class loader per stream would only force recompilation.
# Read when a stream starts and clones the session.
_DISABLE_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# Held while one of these configs is temporarily set on the caller's session.
_CONF_LOCK = threading.Lock()


class BatchContext(ExitStack):
    """The warehouse snapshot from before a micro-batch, and the DataFrames cached while it runs."""

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self.stored = warehouse

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends. Lost blocks are recomputed from the log."""
        self.callback(df.unpersist)
        with _CONF_LOCK, configured(df.sparkSession, _ADAPTIVE_CACHE_CONF):
            return df.persist()

    def for_lookups(self, df: DataFrame) -> DataFrame:
        """Truncate the lineage of ``df`` so the plan does not double with each chained lookup.

        Skipped for the first batch, which has nothing to look up.
        """
        return truncate_lineage(df) if self.stored.commit_number else df

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the stored rows of ``table`` that match ``keys``, pruning unrelated parts."""
        if not self.stored.parts(table):
            return self.stored.read(table)
        key_set = KeySet.of(keys)
        return key_set.matching(self.stored.near(key_set.spans).read(table))

    def unseen_messages(self, table: Table, messages: DataFrame) -> DataFrame:
        """Return the ``messages`` whose log position is not yet stored in ``table``.

        The table's time column must be ``appended_at``. A replayed message keeps its original
        timestamp, so data older than the batch is not scanned.
        """
        if not self.stored.parts(table):
            return messages
        (min_appended_at,) = messages.agg(F.min("appended_at")).first()
        if min_appended_at is None:
            return messages
        recent_keys = self.stored.read_since(table, min_appended_at).select(
            *LOG_POSITION_KEY
        )
        seen_keys = truncate_lineage(
            KeySet.of(messages.select(*LOG_POSITION_KEY)).matching(recent_keys)
        )
        return anti_join_keys(messages, seen_keys, seen_keys.count())


class StreamJob(ABC):
    """Base class for a job that consumes a set of topics and owns the tables in one directory."""

    name: str
    sources: Sequence[SourceTable]

    # The tables from which the job may retract stored copies of a change.
    change_tables: Sequence[Table] = ()

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations. Must support streaming and batch input."""

    @abstractmethod
    def writes(self, decoded: DataFrame, batch: BatchContext) -> Iterable[TableWrite]:
        """Return the table writes for one batch of decoded messages."""

    def load(self, messages: DataFrame, root: str) -> Warehouse:
        """Apply a static DataFrame of messages as one batch, for a backfill or a snapshot."""
        self._checkpoint(messages.sparkSession, root)
        return self._apply(
            self.decode(messages), Warehouse.open(messages.sparkSession, root)
        )

    def start(
        self,
        messages: DataFrame,
        root: str,
        every: timedelta | None = None,
        portion: str = "all",
    ) -> StreamingQuery:
        """Start a streaming query over ``messages``, or resume from the last checkpoint.

        With a trigger interval (``every``), the job keeps running. Without one, it stops after
        processing all available messages. Each ``portion`` of the log has its own checkpoint.
        """
        warehouse = Warehouse.open(messages.sparkSession, root)

        def process_batch(decoded: DataFrame, _batch_id: int) -> None:
            nonlocal warehouse
            batch_warehouse = dataclasses.replace(warehouse, spark=decoded.sparkSession)
            warehouse = self._apply(decoded, batch_warehouse.newest())

        if every is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{every.total_seconds()} seconds"}
        checkpoint_dir = f"{self._checkpoint(messages.sparkSession, root)}/{portion}"
        writer = (
            self.decode(messages)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        with _CONF_LOCK, configured(
            messages.sparkSession, _DISABLE_ARTIFACT_ISOLATION_CONF
        ):
            return writer.start()

    def catch_up(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> Warehouse:
        """Process all available messages in ``data_dir`` and return the resulting warehouse."""
        root = resolve_output_dir(spark, out_dir, self.name)
        self.start(
            stream_messages(spark, data_dir, self.sources), root
        ).awaitTermination()
        return Warehouse.open(spark, root)

    def in_two_runs(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, cutoff: datetime
    ) -> Iterator[Warehouse]:
        """Process the log in two runs split at ``cutoff``, yielding the warehouse after each."""
        root = resolve_output_dir(spark, out_dir, self.name)
        at_or_after_cutoff = is_at_or_after("appended_at", cutoff)
        for label, predicate in (
            ("before", ~at_or_after_cutoff),
            ("from", at_or_after_cutoff),
        ):
            messages = stream_messages(spark, data_dir, self.sources).filter(predicate)
            portion = f"{label}-{as_utc(cutoff):%Y%m%dT%H%M%S.%f}"
            self.start(messages, root, portion=portion).awaitTermination()
            yield Warehouse.open(spark, root)

    def _apply(self, decoded: DataFrame, warehouse: Warehouse) -> Warehouse:
        with BatchContext(warehouse) as batch:
            writes = list(self.writes(decoded, batch))
            committed = warehouse.commit(writes)
        return merge_small_parts(
            committed, [write.table for write in writes], self.change_tables
        )

    def _checkpoint(self, spark: SparkSession, root: str) -> str:
        """Return the job's checkpoint directory, raising if another job owns ``root``.

        A second job on the same tables would treat the first job's changes as redeliveries and
        leave its own outputs incomplete.
        """
        other_jobs = set(Files(spark, root).folders(f"{root}/_progress")) - {self.name}
        if other_jobs:
            raise ValueError(
                f"{root} belongs to {other_jobs.pop()}; give {self.name} its own folder."
            )
        return f"{root}/_progress/{self.name}"
