"""Compute exact top-k inner product matches between blocks of vectors and merge the results."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORED = "query_id long, vec_id long, score double"

_QUERIES_AT_ONCE = 256

# Relative to the largest possible product; well above matrix multiplication rounding error.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Vectors:
    """A block of double-precision vectors and their IDs."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build from the ``id`` and ``embedding`` columns, zero-padding shorter vectors."""
        lengths = np.asarray(pc.list_value_length(rows["embedding"]))
        values = np.zeros((len(rows), dimensions))
        values[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        )
        return cls(np.asarray(rows["id"], np.int64), values)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


def best_matches(queries: Vectors, items: Vectors, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` items per query, excluding its own ID and breaking ties by smallest ID.

    Matrix multiplication selects the candidates. They are then rescored by summing in component
    order, so a pair's score is bit-identical regardless of which block it is computed in.
    """
    items = _without_surplus_copies(items, k + 1)
    max_magnitude = np.abs(items.values).max()
    for start in range(0, max(len(queries.ids), 1), _QUERIES_AT_ONCE):
        query_batch = queries[start : start + _QUERIES_AT_ONCE]
        not_self = query_batch.ids[:, None] != items.ids
        approx_scores = np.where(not_self, query_batch.values @ items.values.T, -np.inf)
        kth_index = max(len(items.ids) - k, 0)
        margin = _TOLERANCE * max_magnitude * np.abs(query_batch.values).sum(axis=1)
        thresholds = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - margin
        )
        query_rows, item_rows = np.nonzero(
            not_self & (approx_scores >= thresholds[:, None])
        )
        scores = np.zeros(len(query_rows))
        for query_component, item_component in zip(
            query_batch.values.T, items.values.T
        ):
            scores += query_component[query_rows] * item_component[item_rows]
        order = np.lexsort((items.ids[item_rows], -scores, query_rows))
        top_k = order[_rank_within(query_rows) < k]
        yield pa.record_batch(
            {
                "query_id": query_batch.ids[query_rows[top_k]],
                "vec_id": items.ids[item_rows[top_k]],
                "score": scores[top_k],
            }
        )


def merge_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank and keep the top ``k`` distinct matches per query. Tasks prune before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_window).alias("rank")
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def exact_matches(items: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Run a brute-force top-k search for a bounded set of queries in one scan of ``items``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Vectors.of(batch, queries.values.shape[1])
            yield from best_matches(queries, block, k)

    return merge_matches(items.mapInArrow(search_batches, SCORED), k)


def _without_surplus_copies(items: Vectors, max_copies: int) -> Vectors:
    """Keep the ``max_copies`` smallest IDs per distinct vector; the rest lose every tie-break."""
    row_bytes = items.values.view(
        f"V{items.values.shape[1] * items.values.itemsize}"
    ).ravel()
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.lexsort((items.ids, group_ids))
    return items[order[_rank_within(group_ids[order]) < max_copies]]


def _rank_within(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
