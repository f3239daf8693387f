"""Detect licence notices using a positional inverted index of their rarest words.

A first pass computes the document frequency of each template word. Each template is indexed by its
anchors: the words with the highest inverse document frequency (IDF), along with their positions.
Each anchor found in a document votes for a template start offset. At offsets with enough votes,
the key phrases are verified and the rest of the template is scored.

Text is split on ASCII punctuation and whitespace, A-Z is lowercased, and word positions are
zero-based. Null text is treated as empty. Every input row, including duplicates, is counted and
produces one output row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import HashLookup, ranges, run_starts
from tillwake.llm.license_templates import TEMPLATES, Template
from tillwake.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    split_batches,
    tokenize,
)

# Anchor words indexed per template, and how many must agree on a start offset.
_ANCHORS, _VOTES = 6, 2

# Templates with key phrases tolerate one inserted or deleted word per this many words.
_WORDS_PER_EDIT = 5

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "word": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<template: int, label: string, word: long, score: double>>"
)


@dataclass(frozen=True)
class _Wording:
    """A template tokenized into word hashes, with the offset of each key phrase."""

    label: str
    words: list[int]
    key_phrases: list[tuple[int, list[int]]]
    slack: int

    @classmethod
    def of(cls, template: Template) -> "_Wording":
        words = _hash_words(template.text)
        phrases = [_hash_words(phrase) for phrase in template.key_phrases] or [words]
        offsets = [
            _find_nearest_phrase(words, phrase, 0, len(words)) for phrase in phrases
        ]
        if None in offsets or not all(phrases):
            raise ValueError(
                f"{template.text!r} must have words and hold all its key phrases."
            )
        tolerance = len(words) // _WORDS_PER_EDIT if template.key_phrases else 0
        return cls(template.label, words, sorted(zip(offsets, phrases)), tolerance)

    def verify(
        self, doc_hashes: np.ndarray, start: int, idf: dict[int, float]
    ) -> tuple[int, float]:
        """Return the position of the first key phrase and the match score.

        The score is the IDF-weighted fraction of template bigrams found in the candidate window,
        or 0 if a key phrase is missing.
        """
        window_start = max(start - self.slack, 0)
        window = doc_hashes[
            window_start : start + len(self.words) + self.slack
        ].tolist()
        positions = [
            _find_nearest_phrase(
                window, phrase, start - window_start + offset, self.slack
            )
            for offset, phrase in self.key_phrases
        ]
        if None in positions:
            return start, 0.0
        window_bigrams = set(zip(window, window[1:]))
        weights = {
            pair: idf[pair[0]] + idf[pair[1]]
            for pair in zip(self.words, self.words[1:])
        }
        missing_weight = sum(
            weight for pair, weight in weights.items() if pair not in window_bigrams
        )
        return window_start + positions[0], 1 - missing_weight / (
            sum(weights.values()) or 1
        )


class _InvertedIndex:
    """An index of (template, offset) postings, sorted by anchor word."""

    def __init__(self, hashed_templates: Sequence[_Wording], idf: dict[int, float]):
        self.wordings, self.idf = hashed_templates, idf
        postings = sorted(
            (word, template_idx, offset)
            for template_idx, template in enumerate(hashed_templates)
            for offset, word in sorted(enumerate(template.words), key=self._commonness)[
                :_ANCHORS
            ]
        )
        words = np.array([posting[0] for posting in postings], np.uint64)
        self.templates, self.places = np.array([posting[1:] for posting in postings]).T
        anchors, self.firsts, self.counts = np.unique(
            words, return_index=True, return_counts=True
        )
        self.find_anchors = HashLookup(anchors)
        self.needed = np.array(
            [min(_VOTES, len(template.words)) for template in hashed_templates]
        )

    def matches(self, words: TokenizedTexts, min_score: float) -> list[list[dict]]:
        """Return the verified matches for each document, ordered by position."""
        hashes = words.hashes()
        scores: dict[tuple[int, int, int], float] = {}
        for doc_idx, template_idx, start in self._candidates(words, hashes):
            doc_hashes = hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            position, score = self.wordings[template_idx].verify(
                doc_hashes, start, self.idf
            )
            if score >= scores.get((doc_idx, position, template_idx), min_score):
                scores[doc_idx, position, template_idx] = score
        results: list[list[dict]] = [[] for _ in words.counts]
        for (doc_idx, position, template_idx), score in sorted(scores.items()):
            label = self.wordings[template_idx].label
            results[doc_idx].append(
                {
                    "template": template_idx,
                    "label": label,
                    "word": position,
                    "score": score,
                }
            )
        return results

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> list[list[int]]:
        """Return each (document index, template index, start offset) with enough anchor votes."""
        anchors = self.find_anchors(hashes)
        hits = np.flatnonzero(anchors >= 0)
        counts = self.counts[anchors[hits]]
        postings = ranges(self.firsts[anchors[hits]], counts)
        hits = np.repeat(hits, counts)
        doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
        starts = hits - words.bounds[doc_indices] - self.places[postings]
        votes = np.stack([doc_indices, self.templates[postings], starts])
        votes = votes[:, np.lexsort(votes)]
        group_starts = run_starts(*votes)
        has_enough_votes = (
            np.diff(group_starts, append=len(hits))
            >= self.needed[votes[1, group_starts]]
        )
        return votes[:, group_starts[has_enough_votes]].T.tolist()

    def _commonness(self, offset_and_word: tuple[int, int]) -> float:
        return -self.idf[offset_and_word[1]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Scan the full text of each row and return its ``doc_id``, ``n_words`` and ``matches``.

    Each match contains the ``template`` index, its ``label``, the ``word`` position of its first
    key phrase, and a ``score`` between ``min_score`` and 1. Verbatim notices are always detected.
    Document text is never shuffled.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError(
            "A scan needs templates, and a min_score above 0 and at most 1."
        )
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    hashed_templates = [_Wording.of(template) for template in templates]
    vocabulary = sorted(
        {word for template in hashed_templates for word in template.words}
    )
    index = _InvertedIndex(
        hashed_templates,
        _inverse_document_frequencies(docs, np.array(vocabulary, np.uint64)),
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"], NON_ALPHANUMERIC_BYTES)
            matches = pa.array(index.matches(words, min_score), pa.list_(_MATCH_TYPE))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}
            )

    return docs.mapInArrow(scan_partition, _SCAN_RESULT_SCHEMA)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> dict[int, float]:
    """Compute the smoothed IDF of each vocabulary word across all documents.

    Each task emits one partial count per word, followed by its total document count.
    """
    vocab_size = len(vocabulary)
    vocab_lookup = HashLookup(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches(batches):
            words = tokenize(batch["text"], NON_ALPHANUMERIC_BYTES)
            contains_word = np.zeros((len(batch), vocab_size + 1), bool)
            contains_word[words.owners, vocab_lookup(words.hashes())] = True
            contains_word[:, vocab_size] = True
            counts += contains_word.sum(axis=0)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "word long, count long"
    )
    counts = np.zeros(vocab_size + 1)
    for word_idx, doc_count in partial_counts.groupBy("word").sum("count").collect():
        counts[word_idx] = doc_count
    idf = 1 + np.log((1 + counts[vocab_size]) / (1 + counts[:vocab_size]))
    return dict(zip(vocabulary.tolist(), idf.tolist()))


def _hash_words(text: str) -> list[int]:
    return tokenize(pa.array([text]), NON_ALPHANUMERIC_BYTES).hashes().tolist()


def _find_nearest_phrase(
    words: list[int], phrase: list[int], expected_start: int, tolerance: int
) -> int | None:
    """Return the ``phrase`` offset nearest to ``expected_start`` within ``tolerance``, or None."""
    starts = range(max(expected_start - tolerance, 0), expected_start + tolerance + 1)
    match_starts = (
        start for start in starts if words[start : start + len(phrase)] == phrase
    )
    return min(
        match_starts, key=lambda start: abs(start - expected_start), default=None
    )
