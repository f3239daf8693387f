from itertools import product

import numpy as np
import pytest

from tests.llm.support import create_df, read_rows, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples
from tillwake.llm import neighbours
from tillwake.llm.hilbert import hilbert_keys
from tillwake.llm.neighbours import find_nearest_neighbours
from tillwake.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, vectors, **options):
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), **options
    )


def recall_against_brute_force(matches, vectors):
    """Return recall@20, asserting that each neighbour list is complete, sorted and scored exactly."""
    results = np.array(sorted(to_tuples(matches))).reshape(-1, 20, 4)
    hits = 0
    for query_id, rows in zip(range(0, len(vectors), 20), results, strict=True):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranking = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        retrieved_ids = set(rows[:, 2])
        expected_order = [n for n in ranking if n in retrieved_ids]
        assert rows.tolist() == [
            [query_id, rank, n, scores[n]] for rank, n in enumerate(expected_order, 1)
        ]
        hits += len(retrieved_ids & set(ranking[:20]))
    return hits / (20 * len(results))


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_corpus(spark, test_data):
    rows = sorted(read_rows(test_data / "sf0.1", "embeddings", "vec_id", "embedding"))
    matches = embedding_neighbours(spark, str(test_data / "sf0.1"))
    assert [dtype for _, dtype in matches.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall_against_brute_force(matches, np.array([vector for _, vector in rows]))
        >= 0.9
    )


def test_clustered_vectors_need_only_a_narrow_window(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32))[rng.integers(200, size=8000)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result = search(spark, vectors, n_curves=8, recall_queries=100)
    assert result.reach < 50
    assert recall_against_brute_force(result.matches, vectors) >= 0.9


def test_ranks_by_inner_product_rather_than_distance(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))
    assert recall_against_brute_force(search(spark, vectors).matches, vectors) >= 0.9


def test_handles_skew_from_duplicate_vectors_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_RANGE_ROWS", 30)
    vectors = np.random.default_rng(3).normal(size=(2000, 4))
    vectors[::2] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    matches = search(spark, vectors, n_curves=6).matches.toArrow()
    assert recall_against_brute_force(matches, vectors) >= 0.9
    assert [row[2] for row in sorted(to_tuples(matches)) if row[0] == 1000] == list(
        range(0, 40, 2)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
    ]
    rows += [(1, [3.0]), (2, [1.0, 1.0]), (3, [-1.0, -1.0]), (3, [5.0, 5.0])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert_same_rows(result.matches, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -3.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_matches_for_fewer_than_two_vectors(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).matches.isEmpty()
