import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    run_statement,
    text_of,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples
from tillwake.llm.language_model import train_language_model
from tillwake.llm.queries import language_model_scores


def chain(seed, n_words=120):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, state, words = Random(seed), 0, []
    for _ in range(n_words):
        state = (3 * state + rng.randrange(3)) % 101
        words.append(f"w{state}")
    return words


TRAINING_TEXTS = [text_of(chain(seed)) for seed in range(150)] + EDGE_CASE_TEXTS[:5]


def ngrams(text, order):
    tokens = ["<start>", *reference_tokenize(text), " "]
    for end in range(2, len(tokens) + 1):
        yield [
            (size, *tokens[max(end - size, 0) : end]) for size in range(1, order + 1)
        ]


def compute_reference_score(text, counts, order):
    def get_quantized_count(gram):
        return 1.5 * 2 ** (counts[gram].bit_length() - 1) - 0.5 if counts[gram] else 0

    smoothed_total = (
        sum(count + 1 for gram, count in counts.items() if gram[0] == 1) + 1
    )
    log_prob, contexts = 0.0, [(1, " ")] * order
    for grams in ngrams(text, order):
        prob = (get_quantized_count(grams[0]) + 1) / smoothed_total
        for gram, context in zip(grams[1:], contexts):
            backoff_weight = 4 * max(get_quantized_count(context), 1) ** 0.8
            prob = (get_quantized_count(gram) + backoff_weight * prob) / (
                get_quantized_count(context) + backoff_weight
            )
        log_prob = log_prob + math.log10(prob)
        contexts = grams
    return log_prob


def train_model(spark, **options):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    return train_language_model(docs, segment_keys=12_000, **options)


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def score_texts(model, spark, texts):
    scored_df = model.score(documents(spark, enumerate(texts)))
    return [row.score for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("order", "max_bytes", "error"),
    [(2, 10**6, 0.02), (3, 10**6, 0.02), (3, 900, 0.02), (2, 0, 1e-9)],
)
def test_bloom_filter_scores_match_reference_at_any_size_limit(
    spark, order, max_bytes, error
):
    model = train_model(spark, order=order, max_filter_bytes=max_bytes)
    assert model.filter.value[0].nbytes <= max_bytes + 8 * model.ngrams.n_segments
    assert (model.first_level > 1) == (max_bytes < 10**6)
    counts = Counter(
        gram
        for text in TRAINING_TEXTS
        for grams in ngrams(text, order)
        for gram in grams
    )
    texts = [text_of(chain(seed)) for seed in range(140, 160)] + [
        text_of(chain(0)[::-1]),
        "",
        "?",
    ]
    expected = [compute_reference_score(text, counts, order) for text in texts]
    assert score_texts(model, spark, texts) == pytest.approx(expected, rel=error)


def test_shuffled_and_out_of_vocabulary_words_score_lower(spark, model):
    words = chain("unseen")
    variants = [
        words,
        Random(1).sample(words, len(words)),
        [f"x{word}" for word in words],
    ]
    fluent_score, shuffled_score, oov_score = score_texts(
        model, spark, map(text_of, variants)
    )
    assert 0 > fluent_score > shuffled_score / 2
    assert shuffled_score > oov_score


def test_base_scores_match_for_joined_and_broadcast_counts(spark, model):
    docs = documents(spark, enumerate([*TRAINING_TEXTS, "never seen"]))
    joined_rows, broadcast_rows = (
        sorted(to_tuples(model.words.score(docs, top_k))) for top_k in (5, 1000)
    )
    assert joined_rows == [
        (*row[:-1], pytest.approx(row[-1])) for row in broadcast_rows
    ]


def test_bloom_filter_size_scales_with_corpus(spark):
    def measure_filter_bytes(n_docs):
        docs = spark.range(n_docs).selectExpr("concat('the ', id) AS text")
        return train_language_model(docs).filter.value[0].nbytes

    assert measure_filter_bytes(5000) > 4 * measure_filter_bytes(1000)


def test_corpus_base_scores_match_sql(spark, corpus):
    docs = pq.read_table(corpus / "documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = sorted(
        to_tuples(run_statement("add_one_unigram_scores", documents=docs, folds=folds))
    )
    actual = sorted(language_model_scores(spark, str(corpus)).collect())
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    base_scores, bloom_scores = np.array(
        [(row.base_score, row.score) for row in actual if row.held_out]
    ).T
    assert bloom_scores.sum() > base_scores.sum()
    assert np.median(bloom_scores / base_scores) == pytest.approx(1, abs=0.05)


def test_scores_each_edge_case_row_independently(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b"),
        (20, "a b"),
        (20, "c"),
        (None, "A B"),
        (None, None),
    ]
    rows.append((21, text_of(chain(1, 400_000))))
    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    scores = language_model_scores(spark, corpus_dir).toArrow()
    expected = [(doc_id, len(reference_tokenize(text)) + 1) for doc_id, text in rows]
    assert_same_rows(scores.select(["doc_id", "n_tokens"]), expected)
    assert all(-math.inf < row["score"] < 0 for row in scores.to_pylist())
    assert (
        len({row["score"] for row in scores.to_pylist() if row["n_tokens"] == 3}) == 1
    )


def test_handles_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(model, spark, ["a b"]) == [0]
    assert model.words.score(documents(spark, [(1, "a b")])).first()[2:] == (3, 0, 0)
    assert model.score(documents(spark, [])).isEmpty()
