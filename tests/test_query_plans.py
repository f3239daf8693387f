"""Test the physical plan properties that determine whether jobs scale to large tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from tillwake import catalog
from tillwake.operators.lookup import KeySet
from tillwake.operators.running import SkewAwareWindow, sum_before
from tillwake.plans.reports.orders import order_funnel
from tillwake.plans.reports.products import stock_balance
from tillwake.session import configured
from tillwake.settings import MAX_BROADCAST_KEYS
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import read_log
from tillwake.streaming.ingest import decode_for_storage

READ_ONLY_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if "out_dir" not in inspect.signature(job).parameters
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_avoids_python_udfs_cross_joins_and_unbounded_ranking(
    spark, hostile_shop, plan, name
):
    plan_text = plan(READ_ONLY_JOBS[name](spark, str(hostile_shop)))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_text
    )
    pre_shuffle_limits = re.findall("WindowGroupLimit .* Partial", plan_text)
    assert len(pre_shuffle_limits) == plan_text.count("Window [row_number()")


def test_current_state_limits_rows_before_shuffle_and_prunes_columns(
    spark, hostile_shop, plan
):
    funnel_df = order_funnel(spark, str(hostile_shop))
    pre_shuffle_plan = plan(funnel_df).split("Exchange hashpartitioning(order_id")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "total_amount" not in plan(funnel_df, "formatted")


def test_decoding_parses_messages_once_and_stays_under_jit_limit(
    spark, hostile_shop, plan
):
    decoded_df = decode_for_storage(read_log(spark, str(hostile_shop)), SOURCES)
    # The second from_json only receives messages in which the first one found an error.
    assert sorted(re.findall(r"from_json\(StructField\((\w+)", plan(decoded_df))) == [
        "flaw",
        "items",
    ]
    assert "PushedFilters: [In(topic" in plan(decoded_df)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(decoded_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.usefixtures("tiny_slices")
def test_keys_are_broadcast_only_up_to_the_limit(spark, plan):
    df = spark.range(1000)
    with configured(spark, {MAX_BROADCAST_KEYS.key: 10}):
        assert "BroadcastHashJoin" in plan(KeySet.of(spark.range(10)).narrow(df))
        assert "Join" not in plan(KeySet.of(spark.range(11)).narrow(df))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("key", "gathers_whole_keys"), [("id", True), ("id % 3", False)]
)
def test_colocate_repartitions_by_key_only_without_skew(
    spark, plan, key, gathers_whole_keys
):
    df = spark.range(1000).selectExpr(f"{key} AS key", "0 AS time")
    colocated_df = SkewAwareWindow.over(df, ["key"], ["time"]).colocate(df)
    assert ("Exchange" in plan(colocated_df)) == gathers_whole_keys


@pytest.mark.usefixtures("tiny_slices")
def test_slice_boundaries_are_constant_folded(spark, plan):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    plan_text = plan(
        SkewAwareWindow.over(df, ["key"], ["id"]).scan(df, before=sum_before(F.lit(1)))
    )
    assert "_slice" in plan_text
    assert "from_json" not in plan_text


@pytest.mark.usefixtures("tiny_slices")
def test_stock_balance_with_skewed_product_scans_ledger_only_twice(
    spark, hostile_shop, plan
):
    plan_text = plan(stock_balance(spark, str(hostile_shop)), "formatted")
    assert "_slice" in plan_text
    assert plan_text.count("inventory_ledger.parquet") == 2


@pytest.mark.parametrize(
    "name",
    ["live_orders", "recent_errors", "recent_order_history", "recent_revenue_buckets"],
)
def test_latest_n_query_uses_one_scan_and_no_eager_jobs(
    spark, hostile_shop, plan, name
):
    spark.sparkContext.setJobGroup(name, "planning")
    plan_text = plan(READ_ONLY_JOBS[name](spark, str(hostile_shop)))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    assert plan_text.count("FileScan") == plan_text.count("TakeOrderedAndProject") == 1
