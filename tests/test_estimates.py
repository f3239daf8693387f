"""Tests that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import DataFolder
from tests.support import query_duckdb, to_tuples
from tillwake import settings
from tillwake.plans.monitoring.delivery import (
    DELAY_QUANTILES,
    delivery_delay_percentiles,
)
from tillwake.plans.reports import customers
from tillwake.session import configured
from tillwake.streaming.jobs.totals import stream_unique_customers

LAST_HOUR_SQL = "FROM orders_now WHERE created_at >= '2024-02-01 11:00:00'"


def approx_loose(exact: int):
    return pytest.approx(exact, rel=0.07, abs=3)


def approx_tight(exact: int):
    return pytest.approx(exact, rel=0.015, abs=2)


def test_estimates_distinct_customers_per_minute(spark, test_data):
    data_dir = test_data / "sf0.1"
    select_list = (
        "date_trunc('minute', created_at), count(DISTINCT customer_id), count(*)"
    )
    expected = to_tuples(
        query_duckdb(
            data_dir, f"SELECT {select_list} {LAST_HOUR_SQL} GROUP BY 1 ORDER BY 1"
        )
    )
    actual = to_tuples(customers.unique_customers_per_minute(spark, str(data_dir)))
    assert actual == [
        (minute, approx_loose(distinct_count), row_count)
        for minute, distinct_count, row_count in expected
    ]


def test_estimates_distinct_customers_in_last_hour(spark, test_data):
    data_dir = test_data / "sf0.1"
    counts_sql = f"SELECT count(DISTINCT customer_id), count(*) {LAST_HOUR_SQL}"
    ((distinct_count, row_count),) = to_tuples(query_duckdb(data_dir, counts_sql))
    actual = to_tuples(customers.distinct_estimates(spark, str(data_dir)))
    assert actual == [
        (
            distinct_count,
            approx_loose(distinct_count),
            approx_tight(distinct_count),
            row_count,
        )
    ]


@pytest.mark.parametrize("count", [0, 1_000_000])
def test_estimates_at_zero_and_high_cardinality(spark, count):
    customer_id = F.when(F.col("id") < count, F.col("id") + 2**40).alias("customer_id")
    actual = to_tuples(
        customers.customer_counts(spark.range(2 * count).select(customer_id))
    )
    assert actual == [(count, approx_loose(count), approx_tight(count), 2 * count)]


def test_merges_sketches_across_micro_batches(spark, test_data, folder: DataFolder):
    log = query_duckdb(
        test_data / "sf0.1", "SELECT * FROM change_log WHERE topic LIKE '%.orders'"
    )
    for batch_index in (0, 1):
        folder.add("change_log", log.to_pylist()[batch_index::2])
    counts_sql = """
        SELECT grain, if(grain = 'all', 'all', left(created_at::VARCHAR, digits)),
               count(*), count(DISTINCT customer_id)
        FROM accepted_messages, (VALUES ('day', 10), ('month', 7), ('all', 0)) AS g(grain, digits)
        WHERE is_deleted = 0 AND customer_id <> 0
        GROUP BY ALL"""
    with configured(spark, {settings.MAX_BATCH_BYTES.key: 1}):
        actual = sorted(to_tuples(stream_unique_customers(spark, str(folder))))
    assert actual == [
        (*fields, approx_loose(n))
        for *fields, n in sorted(to_tuples(query_duckdb(folder.path, counts_sql)))
    ]


def test_delay_percentiles_are_within_rank_tolerance(spark, test_data):
    data_dir = test_data / "sf0.1"
    delays_sql = """
        SELECT topic, appended_at::DATE, list_sort(list(epoch_us(appended_at) // 1000 - ts_ms))
        FROM accepted_messages WHERE ts_ms > 0 GROUP BY ALL"""
    delays_by_group = {
        (topic, day): delays
        for topic, day, delays in to_tuples(query_duckdb(data_dir, delays_sql))
    }
    actual = delivery_delay_percentiles(spark, str(data_dir)).collect()
    assert len(actual) == len(delays_by_group)
    for row in actual:
        delays = delays_by_group[row.topic, row.day]
        assert (row.changes, row.max_ms) == (len(delays), delays[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms
        tolerance = 0.002 * len(delays) + 1
        for name, quantile in DELAY_QUANTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )
