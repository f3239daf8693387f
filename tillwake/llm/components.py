"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.tables import salted_join, stored

EDGES_SCHEMA = "high long, low long"

# Each task contracts about this many edges in memory to reduce distributed iterations.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the smallest node in its component.

    Edges are undirected, non-null (``high``, ``low``) pairs; self-loops and duplicates are allowed.
    Each step is materialized, so losing an executor recomputes at most one step.
    """
    while True:
        edges = stored(_contract_edges(stored(edges, "links")), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges).distinct())


def local_connected_components(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Compute ``connected_components`` in memory for a small edge list."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges within each task, preserving components and orienting edges high to low."""
    flush_threshold = EDGES_PER_TASK

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return local_connected_components(
            *map(np.asarray, pa.Table.from_batches(batches).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= flush_threshold:
                yield build_stars(pending)
                pending = []
        if pending:
            yield build_stars(pending)

    return (
        edges.coalesce(edges.count() // flush_threshold + 1)
        .mapInArrow(contract_partition, EDGES_SCHEMA)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, treating each parent as its own parent too."""
    parents = edges.unionByName(edges.select(F.col("low").alias("high"), "low"))
    conflict_flags = parents.groupBy("high").agg(
        (F.min("low") < F.max("low")).alias("several")
    )
    return conflict_flags.filter("several").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = salted_join(edges, min_neighbours, "low", spread_by="high", how="left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = salted_join(edges, min_neighbours, "high", spread_by="low")
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))
