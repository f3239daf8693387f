"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each n-gram is inserted once per level of its quantised count. A lookup probes successive levels
until the first miss, so the count is never underestimated and rarely overestimated.

The filter is broadcast, so its size is computed up front. If storing all n-grams would exceed the
size limit, only those at or above a minimum level are stored. Rarer n-grams are not dropped:
filter misses fall back to a join, so the cost stays linear in the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    scale_to_range,
    mix64,
)
from tillwake.llm.bloom import BITS_PER_KEY, create_filter, insert, matches
from tillwake.llm.ngram_counts import MAX_LEVEL, Ngrams, count_ngrams, unpack_segments
from tillwake.llm.tables import salted_join, stored
from tillwake.llm.word_counts import WordCounts, count_words, select_keyed_texts
from tillwake.llm.words import split_batches

# The representative count for each level is the midpoint of its range.
_COUNT_BY_LEVEL = np.append(0.0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)

# Witten-Bell smoothing needs the number of distinct words that follow a context. Estimating it from
# the context's count with Heaps' law avoids storing a second statistic in the filter.
_SUCCESSORS_BY_LEVEL = 4 * np.maximum(_COUNT_BY_LEVEL, 1) ** 0.8

_ROWS_PER_BATCH = 1 << 16

_ROW_KEY_SCHEMA = "doc_id long, text_hash long"
_PROBED_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, n_grams long, levels binary, place array<int>, key array<long>"
)
_SCORED_SCHEMA = f"{_ROW_KEY_SCHEMA}, score double"


@dataclass(frozen=True)
class BloomLanguageModel:
    """A model whose ``filter`` stores the n-grams in ``segments`` at or above ``first_level``."""

    words: WordCounts
    ngrams: Ngrams
    segments: DataFrame
    filter: Broadcast
    first_level: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``score`` (the text's log10 probability) per row.

        A null or empty text is scored as just its end token.
        """
        order = self.ngrams.order
        unigram_total = self.words.n_tokens + self.words.n_distinct + 1

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            levels = from_binary_array(batch["levels"], np.uint8).copy()
            offsets = lengths_to_offsets(np.asarray(batch["n_grams"]))
            if "rare" in batch.schema.names:
                rare_ngrams = batch["rare"].flatten()
                parent_rows = batch["rare"].value_parent_indices()
                levels[offsets[parent_rows] + rare_ngrams.field("place")] = (
                    rare_ngrams.field("level")
                )
            scores = _log_probabilities(
                levels.reshape(-1, order).T, offsets // order, unigram_total
            )
            return batch.select(["doc_id", "text_hash"]).append_column(
                "score", pa.array(scores)
            )

        probe = _NgramProber(self.ngrams, self.filter, self.first_level)
        texts = select_keyed_texts(docs)
        if self.first_level == 1:
            scores = texts.mapInArrow(
                lambda batches: map(score_batch, probe(batches)), _SCORED_SCHEMA
            )
        else:
            probed = self._with_rare_levels(texts.mapInArrow(probe, _PROBED_SCHEMA))
            scores = probed.mapInArrow(
                lambda batches: map(score_batch, batches), _SCORED_SCHEMA
            )
        return stored(scores, "scores")

    def _with_rare_levels(self, probed: DataFrame) -> DataFrame:
        first_level = self.first_level

        def extract_rare_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, keys, levels in unpack_segments(batches):
                rows = pa.table(
                    {"key": keys.view(np.int64), "level": levels.view(np.int8)}
                )
                yield from rows.filter(levels < first_level).to_batches(_ROWS_PER_BATCH)

        probed = stored(
            probed.withColumn("row", F.monotonically_increasing_id()), "probed"
        )
        misses = probed.select("row", F.inline(F.arrays_zip("place", "key")))
        rare_ngrams = self.segments.mapInArrow(
            extract_rare_ngrams, "key long, level byte"
        )
        rare_levels = (
            salted_join(misses, rare_ngrams, "key", spread_by="row")
            .groupBy("row")
            .agg(F.collect_list(F.struct("place", "level")).alias("rare"))
        )
        return probed.drop("place", "key").join(rare_levels, "row", "left")


@dataclass(frozen=True)
class _NgramProber:
    """Look up each text's n-gram ``levels``, recording ``place`` and ``key`` for filter misses."""

    ngrams: Ngrams
    filter: Broadcast
    first_level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys, offsets = self.ngrams.keys(batch["text"])
            encoded_keys = pa.array(keys).dictionary_encode()
            levels = self._levels(np.asarray(encoded_keys.dictionary))[
                np.asarray(encoded_keys.indices)
            ]
            misses = np.flatnonzero(levels == 0)
            miss_offsets = np.searchsorted(misses, offsets)
            positions = misses - np.repeat(offsets[:-1], np.diff(miss_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_grams": np.diff(offsets),
                    "levels": to_binary_array(levels, offsets),
                    "place": to_list_array(positions.astype(np.int32), miss_offsets),
                    "key": to_list_array(keys[misses], miss_offsets),
                }
            )

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        cells, cell_offsets = self.filter.value
        segments = (keys >> 32).view(np.int64)
        starts = cell_offsets[segments]
        sizes = cell_offsets[segments + 1] - cell_offsets[segments]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(self.first_level, MAX_LEVEL + 1):
            hashes = mix64(keys[active], level)
            probed_cells = cells[starts[active] + scale_to_range(hashes, sizes[active])]
            if not len(active := active[matches(probed_cells, hashes)]):
                break
            levels[active] = level
        return levels


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    max_filter_bytes: int = 128 << 20,
    segment_keys: int = 1 << 20,
) -> BloomLanguageModel:
    """Count all n-grams of up to ``order`` tokens in every row and broadcast their Bloom filter.

    The broadcast uses at most ``max_filter_bytes`` plus 16 bytes per segment. Each segment is built
    by one task from about ``segment_keys`` n-grams. For empty input, the vocabulary contains only
    the unknown token, so every text has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    word_counts = count_words(docs)
    ngrams = Ngrams(order, word_counts.n_tokens * order // segment_keys + 1)
    segments = count_ngrams(docs, ngrams)
    level_counts = (
        segments.select(F.posexplode("at_level")).groupBy("pos").sum("col").collect()
    )

    def fits_size_limit(min_level: int) -> bool:
        n_entries = sum(
            count * max(level - min_level + 1, 0) for level, count in level_counts
        )
        return n_entries * BITS_PER_KEY <= 8 * max_filter_bytes

    first_level = next(filter(fits_size_limit, range(1, MAX_LEVEL + 2)))
    cells = _build_filter_cells(segments, ngrams.n_segments, first_level)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(cells)
    return BloomLanguageModel(
        word_counts, ngrams, segments, broadcast_filter, first_level
    )


def _build_filter_cells(
    segments: DataFrame, n_segments: int, first_level: int
) -> tuple[np.ndarray, ...]:
    """Build a filter sized for each segment; return the concatenated cells and segment offsets."""

    def build_segment_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment, keys, levels in unpack_segments(batches):
            cells = create_filter(
                int((levels[levels >= first_level] - (first_level - 1)).sum())
            )
            for level in range(first_level, levels.max() + 1):
                keys = keys[levels >= level]
                levels = levels[levels >= level]
                insert(cells, mix64(keys, level))
            columns = {
                "segment": [segment],
                "size": [len(cells)],
                "cells": [cells.tobytes()],
            }
            yield pa.record_batch(columns)

    segment_filters = stored(
        segments.mapInArrow(
            build_segment_filters, "segment long, size long, cells binary"
        ),
        "filter",
    )
    sizes = np.zeros(n_segments, np.int64)
    size_table = segment_filters.select("segment", "size").toArrow()
    sizes[size_table["segment"].to_numpy()] = size_table["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    cells = np.empty(offsets[-1], np.uint64)
    for segment, cell_bytes in segment_filters.select(
        "segment", "cells"
    ).toLocalIterator():
        cells[offsets[segment] : offsets[segment + 1]] = np.frombuffer(
            cell_bytes, np.uint64
        )
    return cells, offsets


def _log_probabilities(
    levels: np.ndarray, offsets: np.ndarray, unigram_total: int
) -> np.ndarray:
    """Return each text's log10 probability, interpolating up from add-one smoothed unigrams.

    ``levels`` has one row per n-gram order.
    """
    ngram_levels = levels[0]
    probabilities = (_COUNT_BY_LEVEL[ngram_levels] + 1) / unigram_total
    for raw_levels in levels[1:]:
        # Every text has one start and one end, so use the end token's count for the start token.
        context_levels = np.roll(ngram_levels, 1)
        context_levels[offsets[:-1]] = levels[0, offsets[1:] - 1]
        # An n-gram is never more frequent than its subsequences; capping removes many false positives.
        ngram_levels = np.minimum(raw_levels, np.minimum(ngram_levels, context_levels))
        context_counts = _COUNT_BY_LEVEL[context_levels]
        n_successors = _SUCCESSORS_BY_LEVEL[context_levels]
        probabilities = (
            _COUNT_BY_LEVEL[ngram_levels] + n_successors * probabilities
        ) / (context_counts + n_successors)
    return np.add.reduceat(np.log10(np.minimum(probabilities, 1)), offsets[:-1])
