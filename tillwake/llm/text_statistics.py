"""Language-agnostic statistics that separate prose from spam, tables, all caps and repetition."""

import string

import numpy as np
import pyarrow as pa

from tillwake.llm.arrays import run_starts, run_sums, window_hashes
from tillwake.llm.words import (
    TokenizedTexts,
    byte_membership_mask,
    iter_row_slices,
    tokenize,
)

_SENTENCE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "exclamation_marks": "!",
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS + "!"))),
    "line_breaks": "\n",
}

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "words_starting_with_a_mark",
    "words_ending_in_a_mark",
    "stuttered_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. All but the log features are ratios.

    Null and empty texts produce a row of zeros.
    """
    return np.concatenate(
        [_compute_statistics(tokenize(texts[rows])) for rows in iter_row_slices(texts)]
    )


def _compute_statistics(words: TokenizedTexts) -> np.ndarray:
    n_bytes = np.maximum(np.diff(words.text_bounds), 1)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_indices = words.owners
    remaining = words.remaining
    is_punctuation = byte_membership_mask(words.data, string.punctuation.encode())

    def byte_ratio(chars: str) -> np.ndarray:
        positions = np.flatnonzero(byte_membership_mask(words.data, chars.encode()))
        return np.diff(np.searchsorted(positions, words.text_bounds)) / n_bytes

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return run_sums(values, words.bounds) / n_words

    word_repeats, top_word_repeats = _count_repeats(hashes, text_indices, len(n_words))
    is_trigram_start = remaining >= 3
    trigrams = window_hashes(hashes, range(3))[is_trigram_start]
    trigram_repeats, _ = _count_repeats(
        trigrams, text_indices[is_trigram_start], len(n_words)
    )
    return np.column_stack(
        [
            *map(byte_ratio, _CHARACTER_CLASSES.values()),
            np.log1p(words.counts),
            np.log1p(mean_over_words(lengths)),
            mean_over_words((lengths <= 3) & ~is_punctuation[words.starts]),
            mean_over_words(is_punctuation[words.starts]),
            mean_over_words(is_punctuation[words.ends - 1]),
            mean_over_words((hashes == np.roll(hashes, -1)) & (remaining > 1)),
            top_word_repeats / n_words,
            word_repeats / n_words,
            trigram_repeats / n_words,
        ]
    )


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Count repeats of earlier items in each text, in total and for the most frequent item."""
    keys = np.sort(text_indices.astype(np.uint64) << 44 | hashes >> 20)
    starts = run_starts(keys)
    repeats = np.diff(starts, append=len(keys)) - 1
    run_text_indices = (keys[starts] >> 44).view(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeats)
    return np.bincount(run_text_indices, repeats, n_texts), max_repeats
