"""Correctness and skew tests for the shared join, prefix sum and connected components helpers."""

from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df
from tests.support import (
    STATIC_SHUFFLE_CONF,
    assert_same_rows,
    max_partition_share,
    to_tuples,
)
from tillwake.llm import components
from tillwake.llm.components import EDGES_SCHEMA, connected_components
from tillwake.llm.tables import (
    salted_join,
    stored,
    filter_by_doc_ids,
    with_exclusive_prefix_sum,
)
from tillwake.session import CHECKPOINT_DIR_KEY, configured
from tillwake.settings import MAX_BROADCAST_KEYS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(0, 60_000, 7).selectExpr("id AS key", "id * 2 AS label")
    with configured(spark, STATIC_SHUFFLE_CONF):
        plain_df = skewed_df.join(lookup_df, "key", how)
        salted_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how=how)
        assert max_partition_share(plain_df) > 0.33
        assert max_partition_share(salted_df) < 0.1
        assert_same_rows(salted_df, plain_df)


def test_prefix_sum_carries_across_partitions_and_batches(spark):
    weights = Random(1).choices(range(9), k=500)
    df = create_df(spark, reversed(list(enumerate(weights))), "n long, weight long")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with configured(spark, STATIC_SHUFFLE_CONF | small_batch_conf):
        actual = with_exclusive_prefix_sum(df, ["n"], F.col("weight"), "before")
    assert_same_rows(
        actual, list(zip(range(500), weights, accumulate(weights, initial=0)))
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "SortMergeJoin"), (3, "BroadcastHashJoin")]
)
def test_ids_are_broadcast_only_within_key_limit(spark, capsys, limit, join):
    docs = create_df(spark, [(1,), (2,), (None,)], "doc_id long")
    ids = create_df(spark, [(2,), (9,), (None,)], "doc_id long")
    with configured(spark, STATIC_SHUFFLE_CONF | {MAX_BROADCAST_KEYS.key: limit}):
        unmatched_df = filter_by_doc_ids(docs, ids, "left_anti")
        unmatched_df.explain()
        assert join in capsys.readouterr().out
        assert to_tuples(unmatched_df) == [(1,)]


def test_stored_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in stored(spark.range(5), "five").inputFiles()
    )


def test_connected_components_handles_long_chain_and_hubs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    chain = Random(2).sample(range(-150, 150), 300)
    hub_edges = [(10**15, n) for n in range(1000, 1400)] + [
        (2000, n) for n in range(2001, 2400)
    ]
    edges = [*zip(chain, chain[1:]), *hub_edges, *hub_edges, (5000, 5000)]
    Random(3).shuffle(edges)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(create_df(spark, edges, EDGES_SCHEMA))
    expected = dict.fromkeys(range(-149, 150), -150) | dict.fromkeys(
        range(2001, 2400), 2000
    )
    expected |= dict.fromkeys([*range(1001, 1400), 10**15], 1000)
    assert_same_rows(actual, list(expected.items()))
