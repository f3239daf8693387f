"""Replay of dead letters with corrected payloads, ingesting each at most once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.model import ColumnType
from tillwake.operators import envelopes
from tillwake.operators.frames import first_per_group, union_by_name
from tillwake.session import truncate_lineage
from tillwake.sources.change_log import LOG_POSITION_KEY
from tillwake.sources.change_tables import POSITION_COLUMNS
from tillwake.sources.parquet import read_table
from tillwake.sources.warehouse import Table, Warehouse, append, replace
from tillwake.streaming.ingest import DEAD_LETTERS, Ingest
from tillwake.streaming.jobs.loading import FULL_INGEST
from tillwake.streaming.runner import BatchContext

REPAIR_COLUMNS = {
    "repair_id": ColumnType.BIGINT,
    **POSITION_COLUMNS,
    "message": ColumnType.TEXT,
}

_OUTCOME_COLUMNS = {
    **POSITION_COLUMNS,
    "repair_id": ColumnType.BIGINT,
    "outcome": ColumnType.TEXT,
    "reason": ColumnType.TEXT,
    "id": ColumnType.BIGINT,
    "op": ColumnType.TEXT,
    "_version": ColumnType.BIGINT,
}

# Closed dead letters are permanently resolved; open ones still need a valid repair.
CLOSED_DEAD_LETTERS = Table("closed_dead_letters", _OUTCOME_COLUMNS)
OPEN_DEAD_LETTERS = Table(
    "open_dead_letters", {**_OUTCOME_COLUMNS, "original_message": ColumnType.TEXT}
)


def replay_dead_letters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the log, replay ``dead_letter_repairs``, and return each dead letter's outcome.

    The outcome is ``unrepaired``, ``dead`` (still invalid), ``skipped``, ``duplicate`` (already
    stored) or ``ingested``.
    """
    repairs = read_table(spark, data_dir, "dead_letter_repairs", REPAIR_COLUMNS)
    warehouse = replay(
        FULL_INGEST, FULL_INGEST.catch_up(spark, data_dir, out_dir), repairs
    )
    return union_by_name(
        map(warehouse.read, (CLOSED_DEAD_LETTERS, OPEN_DEAD_LETTERS))
    ).select(*_OUTCOME_COLUMNS)


def replay(ingest: Ingest, warehouse: Warehouse, repairs: DataFrame) -> Warehouse:
    """Replay the latest repair for each open dead letter at its original log position.

    The changes, rollup updates and outcomes are committed atomically, so an interrupted or
    repeated replay never double-counts.
    """
    position_key = list(LOG_POSITION_KEY)
    pending = (
        warehouse.read(DEAD_LETTERS)
        .join(warehouse.read(CLOSED_DEAD_LETTERS), position_key, "left_anti")
        .withColumnRenamed("message", "original_message")
        .join(
            first_per_group(repairs, position_key, [F.desc("repair_id")]),
            position_key,
            "left",
        )
    )
    decoded = truncate_lineage(ingest.decode(pending))
    with BatchContext(warehouse) as batch:
        changes = ingest.supplement(decoded.drop("original_message"), batch)
        ingested_positions = union_by_name(
            source_changes.accepted.select(*position_key)
            for source_changes in changes.values()
        )
        outcomes = truncate_lineage(_build_repair_outcomes(decoded, ingested_positions))
        is_open = F.col("outcome").isin("unrepaired", "dead")
        return warehouse.commit(
            [
                *ingest.store(changes, batch),
                append(
                    CLOSED_DEAD_LETTERS,
                    outcomes.filter(~is_open).select(*CLOSED_DEAD_LETTERS.columns),
                ),
                replace(OPEN_DEAD_LETTERS, outcomes.filter(is_open)),
            ]
        )


def _build_repair_outcomes(
    decoded: DataFrame, ingested_positions: DataFrame
) -> DataFrame:
    is_unrepaired = F.col("repair_id").isNull()
    verdict = F.col("verdict")
    outcome = (
        F.when(is_unrepaired, "unrepaired")
        .when(envelopes.is_dead(), "dead")
        .when(verdict == envelopes.SKIPPED, "skipped")
        .when(F.col("is_ingested"), "ingested")
        .otherwise("duplicate")
    )
    reason = F.when(is_unrepaired, F.col("reason")).when(envelopes.is_dead(), verdict)
    header_columns = [
        F.when(envelopes.is_usable(), F.col(name)).alias(name)
        for name in ("id", "op", "_version")
    ]
    flagged = decoded.join(
        ingested_positions.withColumn("is_ingested", F.lit(True)),
        list(LOG_POSITION_KEY),
        "left",
    )
    return flagged.select(
        *LOG_POSITION_KEY,
        "repair_id",
        outcome.alias("outcome"),
        reason.alias("reason"),
        *header_columns,
        "original_message",
    )
