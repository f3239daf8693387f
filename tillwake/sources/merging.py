"""Small-file compaction for tables with frequent appends."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tillwake.functions.times import to_year_month
from tillwake.operators.lookup import KeySet, anti_join_keys
from tillwake.settings import GIB, MERGE_FAN_IN, MIB
from tillwake.sources.change_tables import RETRACTIONS
from tillwake.sources.warehouse import Part, Table, Warehouse, TableWrite, part_folder

# Target file size for rewrites, and the estimated size of a row that has not been written yet.
TARGET_FILE_BYTES = 128 * MIB
_ESTIMATED_ROW_BYTES = 64

# Parts of this size or larger are efficient to read and not worth rewriting.
_LARGE_PART_BYTES = GIB


def merge_table(warehouse: Warehouse, table: Table) -> Warehouse:
    """Compact the whole table using its merge function. Query results are unchanged throughout."""
    return warehouse.commit([_merge_parts(warehouse, table, warehouse.parts(table))])


def merge_small_parts(
    warehouse: Warehouse, tables: Iterable[Table], change_tables: Iterable[Table] = ()
) -> Warehouse:
    """Merge parts once enough have accumulated in the same month and size tier.

    Size-tiered compaction limits write amplification: a row is rewritten only a few times rather
    than on every run. Accumulated retractions are applied to ``change_tables``, so the
    retractions table never holds more than a few batches.
    """
    fan_in = max(2, MERGE_FAN_IN.get(warehouse.spark))
    if change_tables and len(warehouse.parts(RETRACTIONS)) >= fan_in:
        warehouse = _apply_retractions(warehouse, change_tables)
    writes = []
    for table in tables:
        tiers = defaultdict(list)
        for part in warehouse.parts(table):
            if part.size < (
                TARGET_FILE_BYTES // 4 if table.part_per_task else _LARGE_PART_BYTES
            ):
                tiers[
                    part.month, int(math.log(max(part.size / MIB, 1), fan_in))
                ].append(part)
        parts_to_merge = [
            part for tier in tiers.values() if len(tier) >= fan_in for part in tier
        ]
        if parts_to_merge:
            writes.append(_merge_parts(warehouse, table, parts_to_merge))
    return warehouse.commit(writes)


def find_parts_with_keys(
    warehouse: Warehouse, table: Table, key_set: KeySet
) -> list[Part]:
    """Return the parts containing at least one row that matches ``key_set``."""
    candidate_parts = warehouse.near(key_set.spans).parts(table)
    if not candidate_parts:
        return []
    df = warehouse.read(table, candidate_parts).select(
        *key_set.keys.columns, part_folder()
    )
    folders = {
        row.folder for row in key_set.matching(df).select("folder").distinct().collect()
    }
    return [part for part in candidate_parts if part.folder in folders]


def rewrite_parts(
    table: Table, parts: Collection[Part], df: DataFrame, num_new_rows: int = 0
) -> TableWrite:
    """Build a write that replaces ``parts`` with ``df``, which adds about ``num_new_rows`` rows."""
    repartitioned_df = repartition_by_sort_key(
        table, df, estimate_file_count(parts, num_new_rows)
    )
    return TableWrite(table, repartitioned_df, set(parts).__contains__)


def estimate_file_count(parts: Iterable[Part], num_new_rows: int = 0) -> int:
    """Estimate the number of output files for ``parts`` plus ``num_new_rows`` additional rows."""
    return (
        sum(part.size for part in parts) + num_new_rows * _ESTIMATED_ROW_BYTES
    ) // TARGET_FILE_BYTES + 1


def repartition_by_sort_key(
    table: Table, df: DataFrame, files: int | None = None
) -> DataFrame:
    """Range-partition by the sort key so that readers can skip files using min/max statistics."""
    if not table.sort_by:
        return df
    month_exprs = [to_year_month(table.month_of)] if table.month_of else []
    return df.repartitionByRange(
        *([files] if files else []), *month_exprs, *table.sort_by
    )


def _merge_parts(
    warehouse: Warehouse, table: Table, parts: Collection[Part]
) -> TableWrite:
    df = warehouse.read(table, parts)
    return rewrite_parts(table, parts, table.merge(df) if table.merge else df)


def _apply_retractions(warehouse: Warehouse, tables: Iterable[Table]) -> Warehouse:
    retractions = KeySet.of(warehouse.read(RETRACTIONS))
    writes = [TableWrite(RETRACTIONS, retractions.keys.limit(0), lambda part: True)]
    for table in tables:
        if parts := find_parts_with_keys(warehouse, table, retractions):
            remaining_df = anti_join_keys(
                warehouse.read(table, parts), retractions.keys, retractions.count
            )
            writes.append(rewrite_parts(table, parts, remaining_df))
    return warehouse.commit(writes)
