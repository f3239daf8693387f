"""Integrity checks for lost or invalid changes: constraint violations, orphans and stale rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import SourceTable
from tillwake.operators.constraints import count_violations
from tillwake.operators.envelopes import decode_accepted_changes
from tillwake.operators.frames import union_by_name
from tillwake.operators.skew import salted_lookup_join
from tillwake.operators.versions import latest_rows
from tillwake.shop.data import open_shop
from tillwake.shop.schema import SOURCE_CONSTRAINTS, SOURCES, VERSION_TABLES
from tillwake.sources.change_log import read_messages


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows that violate each not-null, range, enum and unique constraint."""
    shop = open_shop(spark, data_dir)
    return union_by_name(
        count_violations(shop.current(source), source.columns, constraints).select(
            F.lit(VERSION_TABLES[source]).alias("table_name"), "*"
        )
        for source, constraints in SOURCE_CONSTRAINTS.items()
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rows whose foreign key references a ``deleted`` or ``missing`` parent."""
    shop = open_shop(spark, data_dir)
    parent_tables = {
        parent
        for constraints in SOURCE_CONSTRAINTS.values()
        for parent in constraints.refers_to.values()
    }
    parents = union_by_name(
        latest_rows(shop.versions(source), source.key).select(
            F.col(source.key).alias("parent_id"),
            F.lit(source.name).alias("parent"),
            "is_deleted",
        )
        for source in SOURCES
        if source in parent_tables
    )
    joined = salted_lookup_join(
        _foreign_key_references(shop.current),
        parents,
        ["parent_id", "parent"],
        spread_by=["child_id"],
        like=_foreign_key_references(shop.versions),
    )
    is_deleted = F.col("is_deleted")
    orphan_reason = F.when(is_deleted.isNull(), "missing").when(
        is_deleted == 1, "deleted"
    )
    return joined.select(
        "child_table",
        "child_id",
        "fk_column",
        "parent_id",
        orphan_reason.alias("problem"),
    ).dropna(subset="problem")


def shadowed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where a change without an LSN shadows later changes.

    Such a change is versioned by its capture time, which can exceed every real LSN, so later
    changes never take effect. Each affected row is reported with its highest shadowed change and
    the time from the shadowing change to the last captured change that has an LSN.
    """
    sources = [source for source in SOURCES if not source.insert_only]
    changes = decode_accepted_changes(read_messages(spark, data_dir, sources), sources)
    change = F.struct("_version", "ts_ms", "op")
    has_lsn = F.expr("lsn <=> _version")
    return (
        changes.groupBy("topic", "id")
        .agg(
            F.max(F.when(~has_lsn, change)).alias("stuck"),
            F.max(F.when(has_lsn, change)).alias("hidden"),
            F.max(F.when(has_lsn, F.col("ts_ms"))).alias("last_captured"),
        )
        .filter("stuck._version > hidden._version AND stuck.ts_ms < last_captured")
        .selectExpr(
            "topic",
            "id",
            "stuck._version AS stuck_version",
            "hidden._version AS hidden_version",
            "hidden.op AS hidden_op",
            "last_captured - stuck.ts_ms AS behind_ms",
        )
    )


def _foreign_key_references(
    read_table: Callable[[SourceTable], DataFrame],
) -> DataFrame:
    """Return one row per child row and non-null foreign key, so one join can check them all."""
    references = []
    for source, constraints in SOURCE_CONSTRAINTS.items():
        foreign_keys = [
            F.struct(
                F.lit(column).alias("fk_column"),
                F.lit(parent.name).alias("parent"),
                F.col(column).alias("parent_id"),
            )
            for column, parent in constraints.refers_to.items()
        ]
        if foreign_keys:
            child_table = F.lit(VERSION_TABLES[source]).alias("child_table")
            child_id = F.col(source.key).alias("child_id")
            references.append(
                read_table(source).select(
                    child_table, child_id, F.inline(F.array(*foreign_keys))
                )
            )
    return union_by_name(references).dropna(subset="parent_id")
