"""End-to-end pipeline tests on a corpus with injected synthetic documents."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import create_df, read_rows, replace_words, text_of, write_corpus
from tests.support import to_tuples
from tillwake.llm.corpus import read_corpus_table
from tillwake.llm.token_shards import TokenShards
from tillwake.llm.vocabulary import Vocabulary
from tillwake.session import configured

CLEAN, COPY, NEAR_COPY, LEAK, SPAM = range(10**9, 10**9 + 5)


def write_corpus_with_docs(spark, corpus, folder, docs):
    other_tables = {
        name: read_corpus_table(spark, str(corpus), name)
        for name in ("labels", "benchmark")
    }
    return write_corpus(folder, documents=docs, **other_tables)


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    """Run the pipeline and return each stage's input, the shard index and the token shards."""
    high_quality_ids = {
        n for n, quality in read_rows(corpus, "labels", "doc_id", "quality") if quality
    }
    texts = [
        text
        for n, text in read_rows(corpus, "documents", "doc_id", "text")
        if n in high_quality_ids
    ]
    clean_words, other_words = (
        Random(seed).choices(" ".join(texts).split(" "), k=300) for seed in (1, 2)
    )
    synthetic_texts = {
        CLEAN: text_of(clean_words),
        COPY: text_of(clean_words),
        NEAR_COPY: text_of(replace_words(clean_words, [50, 200])),
        LEAK: text_of(other_words, read_rows(corpus, "benchmark", "text")[0]),
        SPAM: "$$$ ".join(other_words[::-1]),
    }
    docs = read_corpus_table(spark, str(corpus), "documents")
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    folder = tmp_path_factory.mktemp("planted")
    write_corpus_with_docs(
        spark, corpus, folder, docs.union(create_df(spark, rows, docs.schema))
    )
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    settings = {corpus_pipeline.SHARD_FOLDER_SETTING: folder / "shards"}
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(corpus_pipeline, "STAGES", stages)
        index = corpus_pipeline.run(spark, str(folder))
    return stage_inputs, index, TokenShards.open(str(folder / "shards"))


def test_each_filter_drops_expected_documents_without_modifying_rows(tables):
    stage_inputs, _, _ = tables
    assert len({tuple(table.column_names) for table in stage_inputs}) == 1
    for before, after, dropped_ids in zip(
        stage_inputs, stage_inputs[1:], [{SPAM}, {COPY, NEAR_COPY}, {LEAK}]
    ):
        before, after = set(to_tuples(before)), set(to_tuples(after))
        assert after < before
        assert len(after) > 0.8 * len(before)
        assert {row[0] for row in before - after if row[0] >= CLEAN} == dropped_ids


def test_mixing_resamples_documents_and_preserves_word_count(tables):
    (*_, unmixed, mixed), _, _ = tables
    assert set(to_tuples(mixed)) < set(to_tuples(unmixed))
    assert mixed["doc_id"].to_pylist().count(CLEAN) == 3
    before, after = (
        len(" ".join(t["text"].to_pylist()).split()) for t in (unmixed, mixed)
    )
    assert after == pytest.approx(before, rel=0.03)


def test_shard_token_counts_match_mixed_documents(tables):
    (*_, mixed), index, shards = tables
    encode = Vocabulary.read().load().encode_document
    expected = Counter()
    for doc_id, text in to_tuples(mixed.select(["doc_id", "text"])):
        expected[doc_id] += len(encode(text))
    segments = index.select(F.inline(F.arrays_zip("doc_ids", "doc_tokens")))
    assert dict(to_tuples(segments.groupBy("doc_ids").sum("doc_tokens"))) == expected
    assert shards.n_tokens == expected.total()


def test_handles_empty_corpus(spark, corpus, tmp_path):
    docs = read_corpus_table(spark, str(corpus), "documents").limit(0)
    assert corpus_pipeline.run(
        spark, write_corpus_with_docs(spark, corpus, tmp_path, docs)
    ).isEmpty()
