"""Test the vectorised array kernels against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings, strategies

from tests.llm.support import EDGE_CASE_TEXTS, reference_tokenize
from tillwake.llm import bloom
from tillwake.llm.arrays import mix64
from tillwake.llm.words import NON_ALPHANUMERIC_BYTES, iter_row_slices, tokenize

TEXTS_STRATEGY = strategies.lists(
    strategies.none() | strategies.text("aAbéÉ \t\n\x00. ", max_size=90)
)


@settings(deadline=None, derandomize=True, database=None)
@example(texts=EDGE_CASE_TEXTS)
@example(texts=["a" * n + suffix for n in range(45) for suffix in ("", "\x00", "b")])
@given(texts=TEXTS_STRATEGY)
def test_tokenize_matches_reference_without_hash_collisions(texts):
    words = tokenize(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [reference_tokenize(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(text=strategies.text())
def test_tokenize_supports_punctuation_delimiters(text):
    words = tokenize(pa.array([text]), NON_ALPHANUMERIC_BYTES)
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def test_row_slices_cover_each_row_once_with_bounded_size():
    texts = pa.array(["x" * 300, None, "y" * 5000, "", "z" * 300] * 9)
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_row_slices(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[1:]) < 1000 for batch in batches)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys, absent_keys = np.split(mix64(np.arange(200_000, dtype=np.uint64)), 2)
    bloom_filter = bloom.create_filter(len(keys))
    bloom.insert(bloom_filter, keys)
    assert bloom.might_contain(bloom_filter, keys).all()
    assert bloom.might_contain(bloom_filter, absent_keys).mean() < 0.015
