"""Vectorized word tokenization and hashing that avoids creating a Python object per word.

Words are compared by 64-bit hash throughout the package. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwake.llm.arrays import run_starts, mix64

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# Approximate bytes of text a task processes at once. A row counts as at least _ROW_OVERHEAD_BYTES.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Ordered word spans for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Hash each word. ``fold_case`` lowercases ASCII letters only."""
        return hash_spans(
            self.data.lower() if fold_case else self.data, self.starts, self.ends
        )


def tokenize(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words: maximal runs of characters not in the ASCII ``separators``."""
    data, text_bounds = encode_utf8(texts)
    is_word_byte = byte_membership_mask(data, bytes(set(range(256)) - set(separators)))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def encode_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` in 8-byte blocks, vectorized across spans."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return mix64(hashes ^ lengths.astype(np.uint64))


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each. A text is never split."""
    row_bytes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), _ROW_OVERHEAD_BYTES
    )
    starts = run_starts(np.cumsum(row_bytes, dtype=np.int64) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], target_bytes):
            yield batch[row_slice]
