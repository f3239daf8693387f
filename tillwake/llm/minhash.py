"""Shingle sets and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillwake.llm.arrays import (
    GOLDEN_GAMMA,
    run_starts,
    scale_to_range,
    mix64,
    window_hashes,
)
from tillwake.llm.words import tokenize


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes per document: flat ``values`` with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each shingle set."""
        shingle_sets = np.split(self.values, self.bounds[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each document's set of hashed shingles of ``shingle_size`` consecutive words.

    A shorter document produces a single shingle, and a document with no words produces none.
    """
    words = tokenize(texts)
    doc_indices = words.owners
    word_indices = np.arange(len(words.starts))
    padded_indices = word_indices + shingle_size * doc_indices
    padded = np.zeros(len(word_indices) + shingle_size * len(texts), np.uint64)
    padded[padded_indices] = words.hashes()
    is_start = (words.remaining >= shingle_size) | (
        word_indices == words.bounds[doc_indices]
    )
    hashes = window_hashes(padded, range(shingle_size))[padded_indices[is_start]]
    doc_indices = doc_indices[is_start]
    boundary_ids = np.arange(len(texts) + 1)
    for doc_hashes in np.split(hashes, np.searchsorted(doc_indices, boundary_ids)):
        doc_hashes.sort()
    distinct = run_starts(hashes, doc_indices)
    return ShingleSets(
        hashes[distinct], np.searchsorted(doc_indices[distinct], boundary_ids)
    )


def choose_rows_per_band(threshold: float, bands: int, miss_rate: float) -> int:
    """Return the most rows per band that keep the false negative rate within ``miss_rate``.

    The rate is evaluated at similarity ``threshold``. Tries 1 to 16 rows and falls back to 1.
    """
    valid_row_counts = [
        rows for rows in range(1, 17) if (1 - threshold**rows) ** bands <= miss_rate
    ]
    return max(valid_row_counts, default=1)


class OnePermutationHasher:
    """Splits the hash range into bins and keeps the minimum shingle hash in each."""

    def __init__(self, bands: int, rows_per_band: int):
        self.bands = bands
        self.rows = rows_per_band
        self.bins = bands * rows_per_band
        # Each bin has its own fixed probe sequence for densification.
        sort_keys = mix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        self._donors = np.argsort(sort_keys, axis=1).astype(np.int16)

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one MinHash signature row per set.

        Two rows match in a given column with probability equal to the sets' Jaccard similarity.
        """
        sizes = shingle_sets.sizes
        flat_bins = np.repeat(
            np.arange(len(sizes)) * self.bins, sizes
        ) + scale_to_range(shingle_sets.values, self.bins)
        min_indices = run_starts(flat_bins)
        signatures = np.zeros((len(sizes), self.bins), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        signatures.ravel()[flat_bins[min_indices]] = shingle_sets.values[min_indices]
        filled.ravel()[flat_bins[min_indices]] = True

        row, column = np.nonzero(~filled & (sizes > 0)[:, None])
        n_probed = 0
        while len(row):
            probe_bins = self._donors[column, n_probed : 2 * n_probed + 1]
            probe_hits = filled[row[:, None], probe_bins]
            has_hit = probe_hits.any(axis=1)
            source_bin = probe_bins[has_hit, probe_hits[has_hit].argmax(axis=1)]
            signatures[row[has_hit], column[has_hit]] = signatures[
                row[has_hit], source_bin
            ]
            row = row[~has_hit]
            column = column[~has_hit]
            n_probed = 2 * n_probed + 1
        return signatures

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one LSH bucket key per signature band for each set."""
        banded = self.signatures(shingle_sets).reshape(-1, self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, row])
        return keys
