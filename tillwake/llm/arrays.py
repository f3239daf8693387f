"""Hashing and index arithmetic on NumPy arrays, shared by the operators' tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the seeded SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the window of values at ``offsets`` from each index, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined, seed)


def scale_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(size)``, preserving their order."""
    return ((hashes >> 32) * np.asarray(size, np.uint64) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


class HashLookup:
    """A lookup index over sorted hashes, bucketed by their high bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._size = len(sorted_hashes)
        self._known = np.append(sorted_hashes, np.uint64(2**64 - 1))
        self._buckets = 4 * len(sorted_hashes) + 4096
        self._firsts = np.searchsorted(
            scale_to_range(sorted_hashes, self._buckets), np.arange(self._buckets)
        )

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the sorted array, or -1 if not found."""
        positions = self._firsts[scale_to_range(hashes, self._buckets)]
        pending = np.flatnonzero(self._known[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._known[positions[pending]] < hashes[pending]]
        return np.where(
            (self._known[positions] == hashes) & (positions < self._size), positions, -1
        )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one Arrow list per run, viewing uint64 as int64 since Spark has no unsigned type."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def to_unsigned_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a non-null Spark ``long`` column as unsigned hashes."""
    return np.asarray(column, np.int64).view(np.uint64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run as raw bytes, which Spark transfers much faster than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Decode all blobs into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
