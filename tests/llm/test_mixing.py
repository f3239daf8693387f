from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    reference_tokenize,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    STATIC_SHUFFLE_CONF,
    assert_same_rows,
    max_partition_share,
    to_tuples,
)
from tillwake.llm.mixing import compute_document_sizes, plan_mix
from tillwake.llm.queries import plan_round_robin_mix, source_mix
from tillwake.session import configured
from tillwake.settings import MAX_BROADCAST_KEYS

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle((5, 2, 1)))), dict.fromkeys(sources, 0.0)
    unallocated = sum(sizes.values())
    while unallocated > 1e-9:
        total_weight = sum(weights.values())
        targets |= {
            source: targets[source] + unallocated * w / total_weight
            for source, w in weights.items()
        }
        unallocated = sum(
            max(target - 3 * sizes[source], 0) for source, target in targets.items()
        )
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
        weights = {
            source: w
            for source, w in weights.items()
            if targets[source] < 3 * sizes[source]
        }
    return targets


def assert_mix_matches_targets(input_rows, mix_df):
    doc_sizes = {
        doc_id: len(reference_tokenize(text)) for doc_id, _, text in input_rows
    }
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc_id, source, _ in input_rows:
        source_sizes[source] += doc_sizes[doc_id]
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
        assert row.size == doc_sizes.pop(row.doc_id)
        assert row.taken == row.copies * row.size <= 3 * row.size
    assert not doc_sizes
    for source, target in compute_reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(row.source_size == source_sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        error = abs(sum(row.taken for row in source_rows) - target)
        assert error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_corpus_mix_matches_targets(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "source", "text")
    assert_mix_matches_targets(rows, source_mix(spark, str(corpus)))


def test_clamping_cascades_and_mix_is_independent_of_partitioning(spark, tmp_path):
    doc_counts = {"Z": 1, "a": 200, "é": 9, "ｚ": 14, "\U0001f381": 40, None: 30}
    source_texts = [
        (source, "w " * (1 + n % 7))
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    source_texts += [("", None), *[("a", text) for text in EDGE_CASE_TEXTS[:-1]]]
    rows = [(n, *row) for n, row in enumerate(source_texts)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
    )
    mix_df = source_mix(spark, corpus_dir)
    assert_mix_matches_targets(rows, mix_df)
    with configured(spark, STATIC_SHUFFLE_CONF | {MAX_BROADCAST_KEYS.key: 0}):
        assert_same_rows(source_mix(spark, corpus_dir), mix_df)


def test_repeat_preserves_all_document_columns(spark):
    rows = [(n, "big", "a b") for n in range(40)] + [
        (None, "a", "x"),
        *[(77, "a", "y z")] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    sizes_df = compute_document_sizes(docs)
    mix = plan_round_robin_mix(sizes_df)
    copies = dict(to_tuples(mix.account(sizes_df).select("doc_id", "copies")))
    assert copies[None] == copies[77] == 3
    assert mix.repeat(docs).columns == docs.columns
    assert_same_rows(
        mix.repeat(docs),
        [row for row in to_tuples(docs) for _ in range(copies[row[0]])],
    )


def test_mix_is_under_budget_when_sources_are_exhausted_or_unweighted(spark):
    sizes_df = create_df(
        spark, [(n, source, 10) for n, source in enumerate("abcd")], SIZES_SCHEMA
    )
    weights_df = create_df(
        spark, [("a", 1.0), ("b", None), ("c", -1.0), ("unknown", 9.0)], WEIGHTS_SCHEMA
    )
    mix_df = plan_mix(sizes_df, weights_df, max_epochs=2).account(sizes_df)
    assert_same_rows(
        mix_df.select("target", "taken"), [(20, 20), (0, 0), (0, 0), (0, 0)]
    )


def test_seed_controls_sample_and_hot_source_does_not_skew_partitions(spark):
    sizes_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1L AS size"
    )
    weights_df = create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    with configured(spark, STATIC_SHUFFLE_CONF | {MAX_BROADCAST_KEYS.key: 0}):
        first_df, second_df = (
            plan_mix(sizes_df, weights_df, 0.5, seed=seed).repeat(sizes_df)
            for seed in (0, 1)
        )
        assert max_partition_share(first_df) < 0.15
        assert first_df.count() == second_df.count() == 15_000
        assert 7_000 < first_df.intersect(second_df).count() < 8_000


def test_handles_empty_table_and_null_text(spark):
    for rows, expected in (([], []), ([(1, "a", None)], [(1, 0, 0, 0.0, 0, 0, "a")])):
        sizes_df = compute_document_sizes(create_df(spark, rows, DOCUMENTS_SCHEMA))
        assert to_tuples(plan_round_robin_mix(sizes_df).account(sizes_df)) == expected
