"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors are sorted along each curve and partitioned into equal-sized ranges. A query probes the
ranges within a search radius of its position on every curve. The candidates are scored exactly and
the results are merged. The radius is the smallest that reaches the target recall against brute
force on sampled queries: small for clustered vectors and large for unstructured ones.

Rows are ignored if their id is null, or their vector is null, all zeros, or has a null or
non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
lexicographically smallest vector. The result is empty if there are no queries or no vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.hilbert import Curves
from tillwake.llm.inner_products import (
    SCORED,
    Vectors,
    best_matches,
    exact_matches,
    merge_matches,
)
from tillwake.llm.tables import salted_join, stored, with_exclusive_prefix_sum

# One task scores at most this many indexed vectors against about as many queries.
MAX_RANGE_ROWS = 4096

_KEY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Neighbours:
    """The result of a nearest neighbour search.

    ``matches`` has ``query_id``, ``rank``, ``vec_id`` and the exact inner product ``score``.
    ``reach`` is the search radius used.
    """

    matches: DataFrame
    reach: int
    sampled_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_curves: int = 32,
    target_recall: float = 0.95,
    fit_sample_size: int = 4096,
    recall_queries: int = 256,
    seed: int = 0,
) -> Neighbours:
    """Find the approximate top ``k`` neighbours in ``vectors`` for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches the row with its
    own id, and ties go to the smaller id. The projections are fitted on at most ``fit_sample_size``
    vectors, and the search radius is tuned on at most ``recall_queries`` queries.
    """
    if k < 1 or n_curves < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k and n_curves must be positive, and target_recall a positive share."
        )
    items = stored(_filter_valid_vectors(vectors), "vectors")
    queries = stored(_filter_valid_vectors(queries), "queries")
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    shape_aggs = F.count("*"), F.max(F.size("embedding"))
    n_items, item_dimensions, max_norm = items.agg(*shape_aggs, F.max(norm)).first()
    n_queries, query_dimensions = queries.agg(*shape_aggs).first()
    if not n_items or not n_queries:
        return Neighbours(
            merge_matches(items.sparkSession.createDataFrame([], SCORED), k), 0, 1.0
        )

    dimensions = max(item_dimensions, query_dimensions)
    sample = _sample_vectors(items, n_items, fit_sample_size, dimensions, seed)
    curves = Curves.fit(sample.values, max_norm, n_curves, seed)
    positions = _compute_curve_positions(items, queries, curves, dimensions, n_items)
    ground_truth = exact_matches(
        items, _sample_vectors(queries, n_queries, recall_queries, dimensions, seed), k
    )
    radius, recall = _find_min_search_radius(
        ground_truth.toArrow(), positions, n_curves, k + 1, target_recall
    )

    def score_partition(table: pa.Table) -> pa.Table:
        all_vectors = Vectors.of(table, dimensions)
        is_item = table["is_item"].to_numpy()
        return pa.Table.from_batches(
            best_matches(all_vectors[~is_item], all_vectors[is_item], k)
        )

    embeddings = items.withColumn("is_item", F.lit(True)).union(
        queries.withColumn("is_item", F.lit(False))
    )
    assignments = _assign_search_partitions(positions, radius, n_items).join(
        embeddings, ["id", "is_item"]
    )
    scored = assignments.groupBy("range", "lane").applyInArrow(score_partition, SCORED)
    return Neighbours(merge_matches(scored, k), radius, recall)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        df.select(F.col("vec_id").cast("long").alias("id"), "embedding")
        .filter(
            F.col("id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(
    df: DataFrame, count: int, max_rows: int, dimensions: int, seed: int
) -> Vectors:
    """Sample up to ``max_rows`` of ``count`` rows by id hash, independently of partitioning."""
    sampling_hash = F.xxhash64(F.lit(seed), "id")
    candidates = df.filter(F.pmod(sampling_hash, F.lit(count)) < 2 * max_rows)
    return Vectors.of(
        candidates.orderBy(sampling_hash).limit(max_rows).toArrow(), dimensions
    )


def _compute_curve_positions(
    items: DataFrame, queries: DataFrame, curves: Curves, dimensions: int, n_items: int
) -> DataFrame:
    """Compute the position of every item and query on each curve.

    The position (``place``) is the number of preceding items. Queries sort before items with the
    same key, which puts them next to the small ids that win ties.
    """

    def compute_curve_keys(df: DataFrame, is_item: bool) -> DataFrame:
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _KEY_BATCH_SIZE):
                    chunk = Vectors.of(batch.slice(offset, _KEY_BATCH_SIZE), dimensions)
                    curve_keys = curves.keys(chunk.values, as_queries=not is_item)
                    curve, row = np.indices(curve_keys.shape).reshape(2, -1)
                    yield pa.record_batch(
                        {
                            "curve": curve,
                            "key": curve_keys.ravel(),
                            "id": chunk.ids[row],
                        }
                    )

        keys_df = df.mapInArrow(encode_partition, "curve long, key long, id long")
        return keys_df.withColumn("is_item", F.lit(is_item))

    entries = compute_curve_keys(items, True).union(compute_curve_keys(queries, False))
    ranked = with_exclusive_prefix_sum(
        entries, ["curve", "key", "is_item", "id"], F.col("is_item"), "rank"
    )
    position = F.col("rank") - F.col("curve") * n_items
    return ranked.select("id", "is_item", "curve", position.alias("place"))


def _rows_per_range(radius: int) -> int:
    return min(2 * radius, MAX_RANGE_ROWS)


def _find_min_search_radius(
    ground_truth: pa.Table,
    positions: DataFrame,
    n_curves: int,
    min_radius: int,
    target: float,
) -> tuple[int, float]:
    """Increase the search radius until recall reaches ``target``; return the radius and recall."""
    if not len(ground_truth):
        return min_radius, 1.0
    query_ids = ground_truth["query_id"].to_numpy()
    item_ids = ground_truth["vec_id"].to_numpy()
    ids = positions.sparkSession.createDataFrame(
        pa.table({"id": np.union1d(query_ids, item_ids)})
    )
    sample_positions = positions.join(F.broadcast(ids), "id").toArrow()
    sample_positions = sample_positions.sort_by(
        [("id", "ascending"), ("curve", "ascending")]
    )

    def get_positions(lookup_ids: np.ndarray, is_item: bool) -> np.ndarray:
        subset = sample_positions.filter(
            sample_positions["is_item"].to_numpy() == is_item
        )
        row_indices = np.searchsorted(subset["id"].to_numpy()[::n_curves], lookup_ids)
        return subset["place"].to_numpy().reshape(-1, n_curves)[row_indices]

    query_pos = get_positions(query_ids, False)
    item_pos = get_positions(item_ids, True)
    radius = min_radius
    while True:
        range_size = _rows_per_range(radius)
        hits = ((query_pos - radius) // range_size <= item_pos // range_size) & (
            item_pos // range_size <= (query_pos + radius) // range_size
        )
        if (recall := float(hits.any(axis=1).mean())) >= target:
            return radius, recall
        radius += radius // 8 + 1


def _assign_search_partitions(
    positions: DataFrame, radius: int, n_items: int
) -> DataFrame:
    """Assign items and queries to (``range``, ``lane``) search partitions.

    To handle skew, ranges with many queries are salted: queries are hashed across several lanes
    and items are replicated to each lane.
    """
    range_size = _rows_per_range(radius)
    range_offset = F.col("curve") * (n_items // range_size + 1)
    item_range, min_range, max_range = (
        range_offset
        + F.expr(
            f"least(greatest(place + {offset}, 0), {n_items - 1}) div {range_size}"
        )
        for offset in (0, -radius, radius)
    )
    probes = positions.filter(~F.col("is_item")).select(
        "id", "is_item", F.explode(F.sequence(min_range, max_range)).alias("range")
    )
    query_counts = stored(probes.groupBy("range").count(), "crowds")
    n_salts = F.ceil(F.col("count") / MAX_RANGE_ROWS)
    salted_queries = salted_join(
        probes, query_counts, "range", spread_by="id", sizes=query_counts
    ).select("id", "is_item", "range", F.pmod(F.xxhash64("id"), n_salts).alias("lane"))
    replicated_items = (
        positions.filter("is_item")
        .withColumn("range", item_range)
        .join(query_counts, "range")
        .select(
            "id",
            "is_item",
            "range",
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
        )
    )
    return salted_queries.union(replicated_items)
