from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_words,
    read_rows,
    text_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwake.llm.queries import repeated_passages
from tillwake.llm.substrings import Chunker, remove_repeated_passages
from tillwake.llm.words import tokenize

CHUNKER = Chunker()


def digests(*texts):
    chunks = CHUNKER.chunks(tokenize(pa.array(texts)))
    assert (chunks.ends - chunks.starts).max() <= CHUNKER.max_chunk_words
    return [chunks.digests[chunks.owners == i].tolist() for i in range(len(texts))]


def assert_matches_brute_force(rows, cleaned_df):
    """Assert that every repeated 50-word span is detected and only repeated text is removed."""
    results = {row.doc_id: row for row in cleaned_df.collect()}
    seen_ngrams = set()
    for doc_id, text in sorted(rows):
        words, result = reference_tokenize(text), results.pop(doc_id)
        removed = {i for first, last in result.removed for i in range(first, last + 1)}
        assert reference_tokenize(result.text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert (result.n_words, result.n_removed_words) == (len(words), len(removed))
        repeated = set()
        for start in range(len(words)):
            short_ngram, long_ngram = (
                tuple(words[start : start + size]) for size in (CHUNKER.gear_words, 50)
            )
            if short_ngram in seen_ngrams:
                repeated |= set(range(start, start + len(short_ngram)))
            if len(long_ngram) == 50 and long_ngram in seen_ngrams:
                assert (
                    len(removed & set(range(start, start + 50)))
                    >= CHUNKER.min_run_words
                )
            seen_ngrams |= {short_ngram, long_ngram}
        assert removed <= repeated
    assert not results


def test_chunks_are_stable_under_insertion_and_independent_of_adjacent_texts():
    words = generate_words(1, 600)
    original, shifted = digests(
        text_of(words), text_of(["new"], words[:300], "ab", words[300:])
    )
    assert len(set(original) - set(shifted)) <= 8 < len(original) / 10
    assert digests("before", text_of(words), "after")[1] == original


def test_detects_fifty_word_repeats_and_ignores_short_repeats(spark):
    rng, texts = Random(1), []
    for passage_id in range(300):
        passage = generate_words(
            f"passage{passage_id}", 50 if passage_id % 2 else CHUNKER.min_run_words - 1
        )
        for copy in range(2):
            padding = [
                generate_words((passage_id, copy, side), rng.choice((0, 1, 40)))
                for side in "<>"
            ]
            texts.append(text_of(padding[0], passage, padding[1]))
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_passages(documents(spark, rows[::-1]))
    assert_matches_brute_force(rows, cleaned_df)
    modified_ids = cleaned_df.filter("n_removed_words > 0").select("doc_id")
    assert_same_rows(modified_ids, [(n,) for n in range(3, 600, 4)])


def test_repeated_passages_match_brute_force_on_corpus(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    assert_matches_brute_force(rows, repeated_passages(spark, str(corpus)))


def test_empties_duplicate_texts_and_preserves_edge_case_rows(spark):
    text = "\n" + text_of(generate_words(1, 80)) + " é\t"
    long_text = text_of(generate_words("long", 300_000))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (10, text),
        (10, text),
        (None, text),
        (11, long_text),
    ]
    duplicates = [(n, text.replace("a", "A")) for n in range(100, 500)]
    docs = with_conflicting_columns(
        documents(spark, [*unchanged, *duplicates, (12, long_text)])
    )
    emptied = [(n, "\n") for n, _ in duplicates] + [(12, "")]
    assert_same_rows(
        remove_repeated_passages(docs).select("doc_id", "text"), unchanged + emptied
    )


def test_keeps_first_occurrence_of_repeat_within_document(spark):
    passage = generate_words(1, 100)
    rows = [(1, text_of(passage, generate_words(2, 30), passage)), (2, "ha " * 3000)]
    passage_row, repeated_word_row = sorted(
        remove_repeated_passages(documents(spark, rows)).collect()
    )
    assert passage_row.text.startswith(text_of(passage, generate_words(2, 30)))
    ((first, last),) = passage_row.removed
    assert 0 <= first - 130 < CHUNKER.max_chunk_words
    assert 0 <= 229 - last < CHUNKER.max_chunk_words + CHUNKER.gear_words
    assert 0 < len(repeated_word_row.text.split()) < 10


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="sure_words"):
        Chunker(sure_words=20)
