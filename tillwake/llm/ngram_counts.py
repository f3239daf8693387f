"""Quantised counts of all n-grams in a corpus.

An n-gram with count ``c`` has quantisation *level* ``1 + floor(log2(c))``. Its key is a segment id
followed by a 32-bit fingerprint that identifies it within the segment. Tokenization is the same
as in ``word_counts``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwake.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    from_binary_array,
    run_starts,
    scale_to_range,
    mix64,
)
from tillwake.llm.tables import stored
from tillwake.llm.word_counts import iter_partial_counts, build_token_stream
from tillwake.llm.words import split_batches

MAX_LEVEL = 63

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Ngrams:
    """The hashing scheme for n-grams of up to ``order`` tokens."""

    order: int
    n_segments: int

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return keys for the 1- to ``order``-grams ending at each token, and document offsets.

        Keys are in token order. An n-gram that would extend past the start of its document begins
        with a start marker instead.
        """
        tokens, offsets = build_token_stream(texts)
        hashes_by_order = [mix64(tokens)]
        for length in range(2, self.order + 1):
            contexts = np.roll(hashes_by_order[-1], 1)
            contexts[offsets[:-1]] = 0
            hashes_by_order.append(mix64(contexts * GOLDEN_GAMMA + tokens, length))
        hashes = np.column_stack(hashes_by_order).ravel()
        segments = scale_to_range(hashes, self.n_segments).view(np.uint64)
        return segments << 32 | hashes & _LOW_32_BITS_MASK, offsets * self.order


def count_ngrams(docs: DataFrame, ngrams: Ngrams) -> DataFrame:
    """Count n-grams and materialize one row per ``segment``.

    Each row has the segment's ``keys``, their ``levels`` and a level histogram (``at_level``).
    Counts are pre-aggregated before the shuffle, so a frequent n-gram costs no more than a rare
    one.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            ngrams.keys(batch["text"])[0] for batch in split_batches(batches)
        )
        for keys, counts in iter_partial_counts(key_batches):
            offsets = np.append(run_starts(keys >> 32), len(keys))
            yield pa.record_batch(
                {
                    "segment": (keys[offsets[:-1]] >> 32).view(np.int64),
                    "keys": to_binary_array(keys.astype(np.uint32), offsets),
                    "counts": to_binary_array(counts.astype(np.uint32), offsets),
                }
            )

    def merge_and_quantise(partial_counts: pa.Table) -> pa.Table:
        keys, counts = (
            from_binary_array(partial_counts[name], np.uint32)
            for name in ("keys", "counts")
        )
        packed_pairs = np.sort(keys.astype(np.uint64) << 32 | counts)
        group_starts = run_starts(packed_pairs >> 32)
        _, levels = np.frexp(
            np.add.reduceat(packed_pairs & _LOW_32_BITS_MASK, group_starts)
        )
        return pa.table(
            {
                "segment": partial_counts["segment"][:1],
                "keys": [
                    (packed_pairs[group_starts] >> 32).astype(np.uint32).tobytes()
                ],
                "levels": [levels.astype(np.uint8).tobytes()],
                "at_level": [np.bincount(levels)],
            }
        )

    segments = (
        docs.select("text")
        .mapInArrow(count_partition, "segment long, keys binary, counts binary")
        .groupBy("segment")
        .applyInArrow(
            merge_and_quantise,
            "segment long, keys binary, levels binary, at_level array<long>",
        )
    )
    return stored(segments, "ngram-levels")


def unpack_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the segment id, full 64-bit keys and levels for each row from ``count_ngrams``."""
    for batch in batches:
        for segment, keys, levels in zip(
            batch["segment"], batch["keys"], batch["levels"]
        ):
            full_keys = np.uint64(segment.as_py() << 32) | np.frombuffer(
                keys.as_buffer(), np.uint32
            )
            yield segment.as_py(), full_keys, np.frombuffer(
                levels.as_buffer(), np.uint8
            )
