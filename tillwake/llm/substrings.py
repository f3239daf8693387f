"""Deduplicate passages within and across documents using content-defined chunking.

A rolling gear hash is computed over the words, and each text is split at the hash's local minima.
Boundaries depend only on nearby words, so an insertion does not shift distant boundaries, and
identical passages produce identical chunks. Long runs of duplicate chunks are removed.

A chunk is a duplicate if its digest occurs in a document with a smaller ``doc_id`` or earlier in
the same text. Words are split on whitespace and compared after ASCII lowercasing. Rows that share a
``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id`` are only
deduplicated within their own text. Null and empty texts are returned unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import (
    GOLDEN_GAMMA,
    to_unsigned_hashes,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_sums,
    mix64,
)
from tillwake.llm.tables import salted_join, stored
from tillwake.llm.words import TokenizedTexts, split_batches, tokenize

_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed_words long, "
    "removed array<struct<first_word: long, last_word: long>>"
)


@dataclass(frozen=True)
class Chunks:
    """Consecutive chunks of a batch of texts, as word ranges into their ``TokenizedTexts``."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker with a gear hash window of ``gear_words`` words.

    Any ``max_chunk_words`` consecutive words contain a boundary. A duplicate passage of at least
    ``sure_words`` words is therefore always detected, except for less than one chunk plus one hash
    window at each end. Runs shorter than ``min_run_words`` are never removed.
    """

    gear_words: int = 6
    max_chunk_words: int = 11
    sure_words: int = 50

    def __post_init__(self) -> None:
        if self.min_run_words < 1:
            raise ValueError("sure_words must span two chunks and the gear hash.")

    @property
    def min_run_words(self) -> int:
        """Minimum number of words in complete chunks within a duplicate of ``sure_words`` words."""
        return self.sure_words - self.gear_words - 2 * self.max_chunk_words + 2

    def chunks(self, words: TokenizedTexts) -> Chunks:
        """Chunk the texts. Digests span at least one hash window so short chunks do not collide."""
        hashes = words.hashes()
        text_indices = words.owners
        starts = np.flatnonzero(self._cuts(hashes, text_indices))
        ends = np.append(starts[1:], len(hashes))[: len(starts)]
        text_indices = text_indices[starts]
        digest_ends = np.maximum(
            ends, np.minimum(starts + self.gear_words, words.bounds[text_indices + 1])
        )
        word_indices = ranges(starts, digest_ends - starts)
        positions = (word_indices - np.repeat(starts, digest_ends - starts)).view(
            np.uint64
        )
        terms = mix64(hashes[word_indices] + positions * GOLDEN_GAMMA).view(np.int64)
        digests = run_sums(terms, lengths_to_offsets(digest_ends - starts)).view(
            np.uint64
        )
        return Chunks(starts, ends, text_indices, digests)

    def _cuts(self, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a chunk. Zero padding keeps texts independent."""
        window = self.max_chunk_words
        padding = self.max_chunk_words + self.gear_words
        padded_indices = np.arange(len(hashes)) + padding * (text_indices + 1)
        size = len(hashes) + padding * (text_indices.max(initial=0) + 2)
        padded = np.zeros(size + self.gear_words, np.uint64)
        padded[padded_indices] = hashes

        # Roll gear = (gear << shift) + word backwards. Each word shifts out after gear_words steps.
        shift = -(-64 // self.gear_words)
        gear = np.zeros(size, np.uint64)
        for offset in reversed(range(self.gear_words)):
            gear <<= shift
            gear += padded[offset : offset + size]

        minima = _sliding_window_reduce(np.minimum, gear, window)
        is_local_min = (
            _sliding_window_reduce(np.maximum, minima, window)[
                padded_indices - window + 1
            ]
            == gear[padded_indices]
        )
        return is_local_min | (np.diff(text_indices, prepend=-1) > 0)


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return each row's deduplicated ``text``, ``n_words``, ``n_removed_words`` and ``removed``.

    ``removed`` holds spans of zero-based word indices into the original text. Each span is removed
    along with its trailing whitespace, and all other bytes are preserved.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _deduplicate_batch(batch, chunker)

    seen_digests = _find_cross_document_duplicates(
        docs.filter(F.col("doc_id").isNotNull()), chunker
    )
    return docs.join(seen_digests, "doc_id", "left").mapInArrow(
        deduplicate, _CLEANED_SCHEMA
    )


def _find_cross_document_duplicates(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's chunk digests that also occur in a document with a smaller id."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = chunker.chunks(tokenize(batch["text"]))
            chunk_offsets = np.searchsorted(chunks.owners, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digests": to_list_array(chunks.digests, chunk_offsets),
                }
            )

    digests = stored(
        docs.mapInArrow(compute_digests, "doc_id long, digests array<long>"), "chunks"
    )
    chunks = digests.select("doc_id", F.explode("digests").alias("digest"))
    duplicate_chunks = stored(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1),
        "repeated-chunks",
    )
    return (
        salted_join(
            chunks,
            duplicate_chunks,
            "digest",
            spread_by="doc_id",
            sizes=duplicate_chunks,
        )
        .filter(F.col("doc_id") > F.col("first_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("seen"))
    )


def _deduplicate_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    words = tokenize(batch["text"])
    starts, ends, text_indices = _find_repeated_runs(
        chunker.chunks(words), batch["seen"]
    )
    is_long_run = ends - starts >= chunker.min_run_words
    starts = starts[is_long_run]
    ends = ends[is_long_run]
    text_indices = text_indices[is_long_run]
    span_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    n_bytes = (
        np.minimum(next_word_starts, words.text_bounds[text_indices + 1]) - byte_starts
    )
    data = np.delete(np.frombuffer(words.data, np.uint8), ranges(byte_starts, n_bytes))
    offsets = (words.text_bounds - lengths_to_offsets(n_bytes)[span_offsets]).astype(
        np.int32
    )
    validity = batch["text"].is_valid().to_numpy(zero_copy_only=False)
    buffers = map(
        pa.py_buffer, (np.packbits(validity, bitorder="little"), offsets, data)
    )

    text_starts = words.bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - 1 - text_starts], ["first_word", "last_word"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.Array.from_buffers(pa.string(), len(batch), list(buffers)),
            "n_words": words.counts,
            "n_removed_words": run_sums(ends - starts, span_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _find_repeated_runs(
    chunks: Chunks, seen_digests: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the start, end and text index of each maximal run of duplicate chunks."""
    digests = np.concatenate(
        [to_unsigned_hashes(seen_digests.flatten()), chunks.digests]
    )
    text_indices = np.concatenate([seen_digests.value_parent_indices(), chunks.owners])
    _, first_indices = np.unique(
        digests ^ mix64(text_indices.view(np.uint64)), return_index=True
    )
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[first_indices] = False
    is_duplicate = is_duplicate[len(digests) - len(chunks.digests) :]
    extends_run = (
        is_duplicate
        & np.roll(is_duplicate, 1)
        & (np.diff(chunks.owners, prepend=-1) == 0)
    )
    is_run_start = is_duplicate & ~extends_run
    is_run_end = is_duplicate & ~np.roll(extends_run, -1)
    return (
        chunks.starts[is_run_start],
        chunks.ends[is_run_end],
        chunks.owners[is_run_start],
    )


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, window: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window`` values by repeated doubling."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values
