"""Exact similarity search for edges between star members not connected through the star's centre.

Similar sets must share one of their rarest shingles (prefix filtering; Xiao et al., 2008), so
members are grouped by those shingles. A group's largest component holds its *inner* members, and
the rest are *outer* members. Only pairs with an outer member can add an edge. They are compared in
block pairs of bounded size, each of which emits only a spanning forest.

In a large group, outer members are first compared with a single inner block, which merges most of
them into the largest component. Only the remaining outer members are then compared exhaustively.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    local_connected_components,
)
from tillwake.llm.tables import salted_join, stored

# Target shingles per block (half of a block pair). Each set counts as at least _SET_WEIGHT.
BLOCK_SHINGLES = 1 << 19
_SET_WEIGHT = 1 << 10

# Number of shingles per matrix multiplication.
_MATRIX_CHUNK_SIZE = 4096

Counts = TypeVar("Counts", Column, np.ndarray)


def is_similar(overlap: Counts, size_sum: Counts, threshold: Fraction) -> Counts:
    """Check whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def merge_similar_components(
    stars: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Merge ``components`` wherever two members of the same star are similar."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        shingles = block_pair["shingles"].combine_chunks()
        sizes = np.asarray(shingles.value_lengths(), np.int64)
        overlaps = _intersection_sizes(np.asarray(shingles.flatten()), sizes)
        left, right = np.nonzero(
            is_similar(overlaps, sizes[:, None] + sizes, threshold)
        )
        component = block_pair["component"].to_numpy()
        is_new_edge = component[left] > component[right]
        edges = local_connected_components(
            component[left[is_new_edge]], component[right[is_new_edge]]
        )
        return pa.Table.from_batches([edges])

    candidates = shingle_sets.join(
        _filter_split_stars(stars, components), "doc_id", "left_semi"
    )
    postings = stored(
        _group_by_prefix(_extract_prefix_shingles(candidates, threshold), threshold),
        "postings",
    )
    for exhaustive in (False, True):
        members = _with_component(postings, components)
        groups = stored(
            _plan_group_blocks(members).filter(F.col("is_large") | (not exhaustive)),
            "groups",
        )
        n_groups, n_large = groups.agg(F.count("*"), F.count_if("is_large")).first()
        if n_groups:
            block_pairs = _build_block_pairs(members, groups, exhaustive).join(
                shingle_sets.drop("size"), "doc_id"
            )
            edges = block_pairs.groupBy("group", "first", "second").applyInArrow(
                compare_blocks, EDGES_SCHEMA
            )
            components = connected_components(components.unionByName(edges))
        if not n_large:
            break
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col("doc_id") == F.col("high"), "left")
    return joined.select(*df.columns, F.coalesce("low", "doc_id").alias("component"))


def _filter_split_stars(stars: DataFrame, components: DataFrame) -> DataFrame:
    is_split = F.min("component") < F.max("component")
    by_centre = _with_component(stars, components).groupBy("centre")
    split_stars = by_centre.agg(
        is_split.alias("is_split"), F.count("*").alias("count")
    ).filter("is_split")
    split_stars = stored(split_stars, "split-stars")
    return salted_join(
        stars, split_stars, "centre", spread_by="doc_id", sizes=split_stars
    )


def _extract_prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``most`` is the upper bound on their intersection size if that shingle is the rarest shared one.
    """
    doc_shingles = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared = stored(
        doc_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "shared-shingles",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    prefixes = (
        salted_join(doc_shingles, shared, "shingle", spread_by="doc_id", sizes=shared)
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shingles"), F.count("*").alias("n_shared"))
        .select(
            "doc_id",
            "size",
            "n_shared",
            F.posexplode("shingles").alias("rarer", "shingle"),
        )
        .select(
            "shingle",
            "doc_id",
            "size",
            (F.col("n_shared") - F.col("rarer")).alias("most"),
        )
        .filter(is_similar(F.col("most"), F.col("size") + F.col("most"), threshold))
    )
    return stored(prefixes, "prefixes")


def _group_by_prefix(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by prefix shingle, pruning those that cannot reach ``threshold``.

    A set is pruned if even the smallest set with that shingle is too large for its maximum overlap.
    Shingles with the same minimum ``doc_id`` share a ``group``. This keeps long texts, which share
    many shingles with mostly the same documents, in a small number of groups.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("group"),
        F.min("size").alias("least_size"),
        F.count("*").alias("count"),
    )
    members = salted_join(
        prefixes, shingle_stats, "shingle", spread_by="doc_id", sizes=shingle_stats
    )
    is_candidate = is_similar(
        F.col("most"), F.col("size") + F.col("least_size"), threshold
    )
    return members.filter(is_candidate).select("group", "doc_id", "size").distinct()


def _plan_group_blocks(members: DataFrame) -> DataFrame:
    """Compute the inner and outer block counts for each group with more than one component."""
    inner_weight = F.col("largest.weight")
    total_weight = F.col("weight")
    weight = F.greatest("size", F.lit(_SET_WEIGHT))
    return (
        members.groupBy("group", "component")
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("count"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("weight"),
            F.sum("count").alias("count"),
        )
        .filter(total_weight > inner_weight)
        .select(
            "group",
            "count",
            F.col("largest.component").alias("largest"),
            F.ceil((total_weight - inner_weight) / BLOCK_SHINGLES).alias(
                "outer_blocks"
            ),
            F.ceil(inner_weight / BLOCK_SHINGLES).alias("inner_blocks"),
            (total_weight > BLOCK_SHINGLES).alias("is_large"),
        )
    )


def _build_block_pairs(
    members: DataFrame, groups: DataFrame, exhaustive: bool
) -> DataFrame:
    """Pair each outer block with the first inner block, or all other blocks if ``exhaustive``."""
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    id_hash = F.xxhash64("doc_id")
    is_outer = F.col("component") != F.col("largest")
    block = F.when(is_outer, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    target_blocks = (
        F.sequence(F.lit(0), n_outer + n_inner - 1) if exhaustive else F.array(n_outer)
    )
    is_target = (block == n_outer) | exhaustive
    paired_blocks = F.when(is_outer, target_blocks).when(
        is_target, F.sequence(F.lit(0), n_outer - 1)
    )
    return (
        salted_join(members, groups, "group", spread_by="doc_id", sizes=groups)
        .withColumns({"block": block, "partner": F.explode(paired_blocks)})
        .filter(F.col("block") != F.col("partner"))
        .select(
            "group",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
            "doc_id",
            "component",
        )
    )


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix (valid off-diagonal only)."""
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.concatenate([[False], values[1:] == values[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _MATRIX_CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_CHUNK_SIZE]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
