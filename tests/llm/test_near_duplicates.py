from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    reference_tokenize,
    generate_words,
    replace_words,
    run_statement,
    text_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from tillwake.llm import star_remainders
from tillwake.llm.components import EDGES_SCHEMA
from tillwake.llm.minhash import OnePermutationHasher, build_shingle_sets
from tillwake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillwake.llm.queries import near_duplicates


def shingles(text):
    words = reference_tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_groups(rows, threshold):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and len(a & b) >= threshold * len(a | b) and id_a not in groups[id_b]:
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingle_sets[n]), min(group), n == min(group), 1)
        for n, group in groups.items()
    ]


@pytest.mark.parametrize("n_words", [8, 30, 2000])
def test_minhash_estimates_jaccard_similarity_for_short_and_long_texts(n_words):
    hasher, errors = OnePermutationHasher(32, 7), []
    for seed in range(200):
        texts = [
            text_of(generate_words(seed, n_words)),
            text_of(generate_words(seed, n_words * 5 // 4)),
        ]
        sig_a, sig_b = hasher.signatures(build_shingle_sets(pa.array(texts), 5))
        assert sig_a.all()
        errors.append(
            np.mean(sig_a == sig_b) - len(shingles(texts[0])) / len(shingles(texts[1]))
        )
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.06


def test_near_duplicates_match_sql_on_corpus(spark, corpus):
    docs = pq.read_table(corpus / "documents.parquet")
    actual = near_duplicates(spark, str(corpus)).toArrow()
    expected = run_statement("near_duplicates", documents=docs)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(star_remainders, "BLOCK_SHINGLES", 20_000)
    rng = Random(1)
    base_words = generate_words("crowd", 120)
    chain_words = generate_words("chain", 400)
    texts = [
        replace_words(base_words, rng.sample(range(120), rng.randint(2, 4)), n)
        for n in range(400)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        generate_words(f"edge{overlap}", size + 4)
        for overlap in (79, 80, 84, 85)
        for size in (100, overlap)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(text_of, texts), strict=True)
    )
    groups = find_near_duplicate_groups(documents(spark, rows), float(threshold))
    assert_same_rows(groups, brute_force_groups(rows, Fraction(threshold)))


def test_links_similar_members_that_do_not_match_star_centre(spark):
    members = {1: range(100), 2: range(5, 100), 3: range(50, 150), 4: range(900, 990)}
    rows = [(doc_id, list(hashes), len(hashes)) for doc_id, hashes in members.items()]
    shingle_sets = create_df(
        spark, rows, "doc_id long, shingles array<long>, size long"
    )
    stars = create_df(
        spark, [(0, doc_id) for doc_id in members], "centre long, doc_id long"
    )
    empty_edges = create_df(spark, [], EDGES_SCHEMA)
    edges = star_remainders.merge_similar_components(
        stars, empty_edges, shingle_sets, Fraction(4, 5)
    )
    assert to_tuples(edges) == [(2, 1)]


def test_handles_edge_case_rows_and_large_duplicate_group(spark):
    long_words = generate_words("long", 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "one"),
        (None, "one"),
    ]
    rows += [
        (20, text_of(long_words)),
        (21, text_of(replace_words(long_words, [9, 199_990]))),
    ]
    rows += [
        (22, text_of(long_words[:100_000], generate_words("other", 100_000))),
        (23, "É"),
        (24, "é"),
    ]
    rows += (
        [(30, "a b c")] * 3
        + [(n, "A\tb  c") for n in range(1000, 2000)]
        + [(31, "a b c d")]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    groups = find_near_duplicate_groups(docs)

    expected = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    expected |= {13: 3, 14: 4, 15: 5, 16: 6, 21: 20} | dict.fromkeys(
        range(1000, 2000), 30
    )
    assert_same_rows(groups.select("doc_id", "component_id"), list(expected.items()))
    canonical_rows = {row for row in to_tuples(docs) if row[0] in expected.values()}
    null_id_rows = [row for row in to_tuples(docs) if row[0] is None]
    assert_same_rows(
        drop_near_duplicates(docs, groups), [*canonical_rows, *null_id_rows]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert drop_near_duplicates(docs, find_near_duplicate_groups(docs)).isEmpty()
