"""Shared test helpers for comparing results and configuring Spark."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake import catalog, settings
from tillwake.check_sql import load_check_statements, with_shared_ctes

CHECKS = load_check_statements()
JOBS = catalog.discover_jobs()

TINY_SLICES_CONF = {settings.MIN_SLICE_ROWS.key: 3}
ONE_FILE_PER_BATCH_CONF = {
    settings.MAX_BATCH_BYTES.key: 1,
    settings.MERGE_FAN_IN.key: 3,
}

STATIC_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def query_duckdb(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``, with the checks' shared CTEs in scope."""
    return _execute_sql(data_dir, with_shared_ctes(sql))


def _execute_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def max_partition_share(df) -> float:
    # Hash every column so Spark cannot optimise away the work under test.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in to_tuples(partition_stats)]
    return max(sizes) / sum(sizes)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else to_tuples(expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_check(name: str, result: DataFrame, data_dir: Path) -> None:
    """Assert that a job's result matches its reference SQL in schema, rows and any final ORDER BY."""
    actual = result.toArrow()
    expected = _execute_sql(data_dir, CHECKS[name])
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual, expected)
    if re.search(r"^(SELECT \* FROM \w+ )?ORDER BY", CHECKS[name], re.MULTILINE):
        assert to_tuples(actual) == to_tuples(expected), "the rows are in another order"
