import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    read_rows,
    text_of,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_tuples
from tillwake.llm.corpus import read_corpus_table, is_held_out
from tillwake.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
)
from tillwake.llm.queries import quality_scores
from tillwake.llm.text_statistics import STATISTICS, compute_text_statistics
from tillwake.session import configured
from tillwake.settings import MAX_BROADCAST_KEYS


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, label int")


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = compute_text_statistics(
        pa.array([None, "Go go go go!\n#12"])
    )
    assert not null_stats.any()
    expected = dict.fromkeys(
        ("upper_case", "exclamation_marks", "symbols", "line_breaks"), 1 / 16
    )
    expected |= {
        "digits": 2 / 16,
        "sentence_marks": 0,
        "repeated_trigrams": 0,
        "short_words": 0.8,
    }
    expected |= {"log_words": np.log(6), "log_word_length": np.log(3.4)}
    expected |= dict.fromkeys(
        ("words_starting_with_a_mark", "words_ending_in_a_mark"), 0.2
    )
    expected |= dict.fromkeys(
        ("stuttered_words", "commonest_word", "repeated_words"), 0.4
    )
    assert dict(zip(STATISTICS, text_stats, strict=True)) == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_fit_pools_violators_by_weight():
    knots, values = fit_isotonic_regression(
        np.arange(4.0), np.array([0, 1, 0.2, 1]), np.array([1, 1, 3, 1])
    )
    assert (knots.tolist(), values.tolist()) == (
        [0, 1.75, 3],
        pytest.approx([0, 0.4, 1]),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_distributed_fit_matches_ridge_solution_with_edge_case_rows(
    spark, broadcast_limit
):
    texts = [
        text_of(generate_words(n, 40)).replace(" ", " " if n % 2 else "$$ ")
        for n in range(60)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    label_rows = [(n, n % 2) for n in range(62)] + [
        (1, 0),
        (2, None),
        (62, 7),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with configured(spark, {MAX_BROADCAST_KEYS.key: broadcast_limit}):
        model = fit_quality_model(
            docs, with_conflicting_columns(labels(spark, label_rows)), penalty=0.1
        )

    training_rows = [
        (text, 0.5 if n == 1 else n % 2) for n, text in rows if n is not None and n < 62
    ]
    design = model.features(
        compute_text_statistics(pa.array([text for text, _ in training_rows]))
    )
    gram = design.T @ design + 0.1 * np.eye(design.shape[1])
    expected = np.linalg.solve(gram, design.T @ [label for _, label in training_rows])
    assert model.weights == pytest.approx(expected, abs=1e-8)

    scores = to_tuples(docs.select("doc_id", model.score("text")))
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all((score > 0.5) == n % 2 for n, score in scores if n in range(60))


def test_score_defaults_to_one_without_matching_labels(spark):
    docs = documents(spark, [(1, "text")])
    for input_df in (docs, documents(spark, [])):
        model = fit_quality_model(input_df, labels(spark, [(2, 0)]))
        assert (
            to_tuples(input_df.select(model.score("text")))
            == [(1.0,)] * input_df.count()
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, test_data):
    corpus = test_data / "sf0.1"
    true_labels = dict(read_rows(corpus, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, str(corpus)).collect()
    assert len(rows) == len(read_rows(corpus, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) > min_recall
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.01
    )


def test_scores_ignore_held_out_labels_language_and_source(spark, corpus, tmp_path):
    docs, labels_df = (
        read_corpus_table(spark, str(corpus), name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(is_held_out(4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    modified_corpus = write_corpus(
        tmp_path,
        documents=docs.select("doc_id", "text").repartition(3),
        labels=labels_df.withColumn("quality", flipped_quality),
    )
    before, after = (
        dict(to_tuples(quality_scores(spark, folder).select("doc_id", "score")))
        for folder in (str(corpus), modified_corpus)
    )
    assert after == pytest.approx(before, abs=2e-6)
