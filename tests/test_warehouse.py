from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import timestamp_at
from tests.support import assert_same_rows
from tillwake import settings
from tillwake.operators.lookup import KeySet
from tillwake.operators.rollups import Rollup, with_weight
from tillwake.session import configured
from tillwake.sources import warehouse as warehouse_module
from tillwake.sources.merging import (
    repartition_by_sort_key,
    merge_small_parts,
    find_parts_with_keys,
    rewrite_parts,
)
from tillwake.sources.warehouse import Table, Warehouse, TableWrite, append, replace

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
OTHERS_TABLE = Table("others", {"id": "bigint"})
MONTHLY_TABLE = Table(
    "monthly", {"id": "bigint", "t": "timestamp_ntz"}, month_of="t", sort_by=("id",)
)
DATED_ROWS = [
    (1, timestamp_at("23:59", "2023-12-31")),
    (2, timestamp_at("00:00")),
    (3, timestamp_at("12:00")),
    (4, None),
]


@pytest.fixture
def empty(spark, out_dir) -> Warehouse:
    return Warehouse.open(spark, out_dir)


@pytest.fixture
def monthly(spark, empty) -> Warehouse:
    return empty.commit(
        [
            append(
                MONTHLY_TABLE,
                spark.createDataFrame(DATED_ROWS, "id long, t timestamp_ntz"),
            )
        ]
    )


def test_reader_snapshot_is_isolated_from_table_replace(spark, empty):
    snapshot = empty.commit([append(NUMBERS_TABLE, spark.range(2))])
    snapshot.commit([replace(NUMBERS_TABLE, spark.range(5, 6))])
    assert_same_rows(snapshot.read(NUMBERS_TABLE), [(0,), (1,)])
    assert_same_rows(Warehouse.open(spark, empty.root).read(NUMBERS_TABLE), [(5,)])


def test_commit_is_atomic_when_one_write_fails(spark, empty):
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        empty.commit(
            [append(NUMBERS_TABLE, spark.range(3)), append(OTHERS_TABLE, failing_df)]
        )
    reopened = Warehouse.open(spark, empty.root)
    assert reopened.read(NUMBERS_TABLE).isEmpty()
    assert any("/numbers/" in folder for folder in reopened.unlisted_folders())
    assert (
        reopened.commit([append(NUMBERS_TABLE, spark.range(3))])
        .read(NUMBERS_TABLE)
        .count()
        == 3
    )


def test_commit_from_stale_snapshot_is_rejected(spark, empty):
    empty.commit([append(NUMBERS_TABLE, spark.range(1))])
    with pytest.raises(FileExistsError):
        empty.commit([append(NUMBERS_TABLE, spark.range(9))])
    assert Warehouse.open(spark, empty.root).read(NUMBERS_TABLE).count() == 1


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, empty):
    original = empty.commit([append(NUMBERS_TABLE, spark.range(1))])
    original.commit(
        [append(NUMBERS_TABLE, spark.range(1, 2).withColumn("note", F.lit("new")))]
    )
    evolved = Warehouse.open(spark, empty.root)
    assert_same_rows(evolved.read(NUMBERS_TABLE), [(0, None), (1, "new")])
    with pytest.raises(TypeError, match="numbers.note is string"):
        evolved.commit(
            [append(NUMBERS_TABLE, spark.range(1).withColumn("note", F.lit(1)))]
        )


def test_read_since_prunes_older_month_partitions(monthly):
    recent_df = monthly.read_since(MONTHLY_TABLE, timestamp_at("12:00"))
    assert_same_rows(recent_df, [(3, timestamp_at("12:00"))])
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "yyyymm=202402"
    }


def test_partition_rewrite_preserves_files_in_other_partitions(monthly):
    replacement_df = monthly.read(MONTHLY_TABLE).filter("id = 3")
    parts = [
        part for part in monthly.parts(MONTHLY_TABLE) if part.month in (202402, None)
    ]
    rewritten = monthly.commit([rewrite_parts(MONTHLY_TABLE, parts, replacement_df)])
    assert_same_rows(rewritten.read(MONTHLY_TABLE), [DATED_ROWS[0], DATED_ROWS[2]])
    unchanged_parts = set(monthly.parts(MONTHLY_TABLE)) & set(
        rewritten.parts(MONTHLY_TABLE)
    )
    assert [part.month for part in unchanged_parts] == [202312]


def test_merge_small_parts_limits_part_count_and_preserves_totals(spark, empty):
    rollup = Rollup("counts", {"id": "bigint"}, "n", {})
    warehouse = empty
    with configured(spark, {settings.MERGE_FAN_IN.key: 3}):
        for row_count, weight in [(2, 1), (3, 1), (2, 1), (3, -1), (1, 1)]:
            partial_df = rollup.partial(with_weight(spark.range(row_count), weight))
            appended = warehouse.commit([append(rollup.table, partial_df)])
            warehouse = merge_small_parts(appended, [rollup.table])
            assert len(warehouse.parts(rollup.table)) < 3
            assert (
                Warehouse.open(spark, empty.root).commit_number
                == warehouse.commit_number
            )
    assert_same_rows(warehouse.read(rollup.table), [(0, 3), (1, 2)])


def test_commit_files_list_only_new_parts_between_full_manifests(
    spark, empty, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FULL_LIST_EVERY", 3)
    warehouse = empty
    for n in range(5):
        df = spark.range(n, n + 1)
        warehouse = warehouse.commit(
            [append(NUMBERS_TABLE, df), replace(OTHERS_TABLE, df)]
        )
        assert Warehouse.open(spark, empty.root).contents == warehouse.contents
        assert empty.newest().contents == warehouse.contents
    manifests = [
        file.read_text() for file in sorted(Path(empty.root, "_commits").glob("*.json"))
    ]
    assert [manifest.count('"folder"') for manifest in manifests] == [2, 2, 2, 5, 2]


def test_parts_are_pruned_by_key_range(spark, empty):
    table = Table(
        "ranged", {"id": "bigint"}, sort_by=("id",), ranged=("id",), part_per_task=True
    )
    warehouse = empty.commit(
        [
            TableWrite(
                table, repartition_by_sort_key(table, spark.range(0, 800, 2), files=4)
            )
        ]
    )
    keys = KeySet.of(spark.range(800).filter("id IN (10, 701)"))
    assert len(Warehouse.open(spark, empty.root).near(keys.spans).parts(table)) == 2
    assert [
        part.ranges["id"][0] for part in find_parts_with_keys(warehouse, table, keys)
    ] == [0]
