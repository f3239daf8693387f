"""Cross-batch deduplication: each change is accepted exactly once, regardless of batch boundaries.

Among duplicates, the first in log order is accepted. Batches can arrive out of order: files are
picked up by modification time, and partitions advance independently. When a batch contains a
duplicate that precedes the stored row, that row is retracted and its downstream effects reversed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.operators.frames import union_by_name
from tillwake.operators.lookup import KeySet, anti_join_keys
from tillwake.operators.rollups import with_weight
from tillwake.session import truncate_lineage
from tillwake.sources.change_log import LOG_SORT_KEY
from tillwake.sources.change_tables import RETRACTIONS, ChangeTable
from tillwake.streaming.runner import BatchContext


def deduplicate_against_stored(
    incoming_df: DataFrame,
    read_candidates: Callable[[KeySet], DataFrame],
    key_columns: Sequence[str],
    allow_retractions: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate incoming changes against stored ones. Each side must be unique on ``key_columns``.

    ``read_candidates`` reads the stored changes that may match the given keys. Returns the accepted
    incoming rows and the stored rows to retract (None if there are none or retractions are
    disabled). Unless rows are retracted, only the key and log position of stored changes are read.
    """
    key_columns = list(key_columns)
    position = F.struct(*LOG_SORT_KEY)
    key_set = KeySet.of(incoming_df.select(*key_columns))
    stored_df = read_candidates(key_set)
    duplicates_df = truncate_lineage(
        key_set.narrow(stored_df)
        .select(*key_columns, position.alias("stored_at"))
        .join(
            incoming_df.select(*key_columns, position.alias("offered_at")), key_columns
        )
        .selectExpr(
            *key_columns,
            f"{allow_retractions} AND offered_at < stored_at AS is_displaced",
        )
    )
    num_matches, num_retracted = duplicates_df.agg(
        F.count("*"), F.count_if("is_displaced")
    ).first()
    accepted_df = anti_join_keys(
        incoming_df,
        duplicates_df.filter("NOT is_displaced").select(*key_columns),
        num_matches,
    )
    if not num_retracted:
        return accepted_df, None
    retracted_df = KeySet.of(
        duplicates_df.filter("is_displaced").select(*key_columns)
    ).matching(stored_df)
    return accepted_df, truncate_lineage(retracted_df)


@dataclass(frozen=True, eq=False)
class BatchChanges:
    """The accepted and retracted changes for one source in one batch.

    Attributes:
        arrived: Whether the batch contains any usable message for the source.
        accepted: The newly accepted changes.
        withdrawn: Stored rows retracted because this batch has a duplicate earlier in the log, if any.
    """

    home: ChangeTable
    batch: BatchContext
    arrived: bool
    accepted: DataFrame
    withdrawn: DataFrame | None = None

    @property
    def signed(self) -> DataFrame:
        """The accepted changes with weight 1 and the retracted ones with weight -1."""
        retracted_dfs = (
            [] if self.withdrawn is None else [with_weight(self.withdrawn, -1)]
        )
        return union_by_name([with_weight(self.accepted, 1), *retracted_dfs])

    def earlier(self, keys_df: DataFrame) -> DataFrame:
        """Return changes from previous batches that match ``keys_df``, excluding retracted rows."""
        if not self.batch.stored.parts(self.home.table):
            return self.home.read(self.batch.stored)
        key_set = KeySet.of(keys_df)
        return self.standing(
            key_set.matching(self.home.read(self.batch.stored.near(key_set.spans)))
        )

    def standing(self, stored_df: DataFrame) -> DataFrame:
        """Return ``stored_df`` without the rows this batch retracts."""
        if self.withdrawn is None:
            return stored_df
        return stored_df.join(self.withdrawn, list(RETRACTIONS.columns), "left_anti")

    def with_history(self, keys_df: DataFrame) -> DataFrame:
        """Union this batch's accepted changes with the previous changes that match ``keys_df``."""
        return union_by_name([self.accepted, self.earlier(keys_df)])
