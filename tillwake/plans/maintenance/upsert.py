"""Upserts from the change log into a table with exactly one row per order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.operators import envelopes
from tillwake.operators.frames import union_by_name
from tillwake.operators.lookup import KeySet, anti_join_keys
from tillwake.operators.versions import is_not_deleted, latest_rows
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop
from tillwake.shop.schema import ORDERS
from tillwake.sources.change_log import LOG_COLUMNS, LOG_SORT_KEY
from tillwake.sources.merging import (
    repartition_by_sort_key,
    find_parts_with_keys,
    rewrite_parts,
)
from tillwake.sources.warehouse import Table, Warehouse, TableWrite
from tillwake.streaming.ingest import append_dead_letters, decode_for_storage
from tillwake.streaming.runner import BatchContext, StreamJob

# Rows merged from the log record their log position and the commits that inserted and last updated
# the order. These columns are null where the order or the row came from the initial load.
MERGED_ORDERS = Table(
    "orders",
    {
        **ORDERS.stored_columns,
        **{name: LOG_COLUMNS[name] for name in LOG_SORT_KEY},
        "added_in": ColumnType.BIGINT,
        "merged_in": ColumnType.BIGINT,
    },
    month_of="created_at",
    sort_by=("order_id",),
    ranged=("order_id",),
    part_per_task=True,
)


class OrderUpsert(StreamJob):
    """Applies inserts, updates and soft deletes, rewriting only the affected parts.

    The highest version takes precedence, with ties broken by the earliest log position. The upsert
    is therefore idempotent and independent of batch order.
    """

    name = "upsert_log_into_orders"
    sources = (ORDERS,)

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_for_storage(messages, self.sources)

    def writes(self, decoded: DataFrame, batch: BatchContext) -> Iterator[TableWrite]:
        messages = batch.keep(envelopes.deduplicate_messages(decoded, self.sources))
        yield append_dead_letters(messages, batch)

        incoming = latest_rows(
            envelopes.extract_source_rows(messages, ORDERS, LOG_SORT_KEY), "order_id"
        )
        upserts = truncate_lineage(_select_rows_to_upsert(incoming, batch))
        changed_keys = KeySet.of(upserts.select("order_id"))
        if changed_keys.count:
            parts = find_parts_with_keys(batch.stored, MERGED_ORDERS, changed_keys)
            existing = batch.stored.read(MERGED_ORDERS, parts)
            unchanged = anti_join_keys(existing, changed_keys.keys, changed_keys.count)
            yield rewrite_parts(
                MERGED_ORDERS,
                parts,
                union_by_name([unchanged, upserts]),
                changed_keys.count,
            )


ORDER_UPSERT = OrderUpsert()


def upsert_log_into_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the stored orders and return each order with this run's merge action.

    The table in ``out_dir`` is initialized with the latest stored version of each order. Later
    runs read only new log files.
    """
    before = Warehouse.for_output(spark, out_dir, ORDER_UPSERT.name)
    if not before.has(MERGED_ORDERS):
        initial_orders = latest_rows(
            open_shop(spark, data_dir).versions(ORDERS), "order_id"
        )
        before = before.commit(
            [
                TableWrite(
                    MERGED_ORDERS,
                    repartition_by_sort_key(MERGED_ORDERS, initial_orders),
                )
            ]
        )
    after = ORDER_UPSERT.catch_up(spark, data_dir, before.root)
    is_new, is_changed = (
        F.col(name) > before.commit_number for name in ("added_in", "merged_in")
    )
    change_type = (
        F.when(~is_not_deleted(), "deleted")
        .when(is_new, "inserted")
        .otherwise("updated")
    )
    action = F.when(is_changed, change_type).otherwise("kept")
    return after.read(MERGED_ORDERS).select(
        "order_id", *ORDERS.columns, "_version", "is_deleted", action.alias("action")
    )


def _select_rows_to_upsert(incoming: DataFrame, batch: BatchContext) -> DataFrame:
    """Return incoming rows that are new or supersede a stored row. Null positions sort first."""
    position = F.struct(*LOG_SORT_KEY)
    existing = batch.lookup(MERGED_ORDERS, incoming.select("order_id")).select(
        "order_id",
        "added_in",
        F.col("_version").alias("held"),
        position.alias("held_at"),
    )
    version = F.col("_version")
    existing_version = F.col("held")
    is_earlier_duplicate = (version == existing_version) & (position < F.col("held_at"))
    next_commit = F.lit(batch.stored.commit_number + 1).cast("bigint")
    return (
        incoming.join(existing, "order_id", "left")
        .filter(
            existing_version.isNull()
            | (version > existing_version)
            | is_earlier_duplicate
        )
        .select(
            *incoming.columns,
            F.when(existing_version.isNull(), next_commit)
            .otherwise(F.col("added_in"))
            .alias("added_in"),
            next_commit.alias("merged_in"),
        )
    )
