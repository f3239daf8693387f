"""Exact corpus token counts and unigram scoring with add-one (Laplace) smoothing.

Texts are split on whitespace, A-Z is lowercased, and one end token is appended per text. A null or
empty text produces only the end token. Rows are not deduplicated.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import (
    HashLookup,
    to_unsigned_hashes,
    to_list_array,
    run_starts,
    run_sums,
)
from tillwake.llm.tables import salted_join, stored
from tillwake.llm.words import split_batches, tokenize

END_TOKEN = np.uint64(1)

# Number of keys a task pre-aggregates before emitting partial counts to the shuffle.
_KEYS_PER_BATCH = 1 << 21

_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` with the ``count`` of each ``token``, plus corpus-wide totals."""

    table: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame, max_broadcast_tokens: int = 1 << 18) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` and ``base_score`` per row.

        The score is the sum of log10((count + 1) / (total + distinct + 1)) over the text's tokens.
        Counts for up to ``max_broadcast_tokens`` of the most frequent tokens (the head) are
        broadcast; the rest (the tail) are looked up with a salted join.
        """
        head_scores_df = stored(
            self._scored_by_head(docs, max_broadcast_tokens), "head-scores"
        )
        tail_tokens_df = head_scores_df.select(
            "row", F.inline(F.arrays_zip("token", "repeats"))
        )
        tail_scores_df = (
            salted_join(tail_tokens_df, self.table, "token", spread_by="row")
            .groupBy("row")
            .agg(
                F.sum("repeats").alias("tail_known"),
                F.sum(F.col("repeats") * F.log10(F.col("count") + 1)).alias(
                    "tail_score"
                ),
            )
        )
        n_known = F.col("head_known") + F.coalesce("tail_known", F.lit(0))
        log_numerator = F.col("head_score") + F.coalesce("tail_score", F.lit(0.0))
        log_denominator = F.col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        return head_scores_df.join(tail_scores_df, "row", "left").select(
            "doc_id",
            "text_hash",
            "n_tokens",
            n_known.alias("n_known"),
            (log_numerator - log_denominator).alias("base_score"),
        )

    def _most_frequent(self, limit: int) -> DataFrame:
        """Return at most ``limit`` of the most frequent tokens.

        Whole frequency bands are selected in descending order, so no task has to rank tokens.
        """
        band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING)
        band_sizes = sorted(self.table.groupBy(band).count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in band_sizes)
        excluded_bands = (
            band_id
            for (band_id, _), total in zip(band_sizes, running_totals)
            if total > limit
        )
        return self.table.filter(band > next(excluded_bands, -1))

    def _scored_by_head(self, docs: DataFrame, max_broadcast_tokens: int) -> DataFrame:
        head = self._most_frequent(max_broadcast_tokens).toArrow()
        order = np.argsort(to_unsigned_hashes(head["token"]))
        head_log_counts = np.append(np.log10(head["count"].to_numpy()[order] + 1), 0.0)
        head_broadcast = docs.sparkSession.sparkContext.broadcast(
            (to_unsigned_hashes(head["token"])[order], head_log_counts)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head_hashes, log_counts = head_broadcast.value
            lookup = HashLookup(head_hashes)
            for batch in split_batches(batches):
                tokens, bounds = build_token_stream(batch["text"])
                doc_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
                head_indices = lookup(tokens)
                tail_positions = np.flatnonzero(head_indices < 0)
                tail_positions = tail_positions[
                    np.lexsort((tokens[tail_positions], doc_indices[tail_positions]))
                ]
                group_starts = run_starts(
                    tokens[tail_positions], doc_indices[tail_positions]
                )
                tail_bounds = np.searchsorted(
                    doc_indices[tail_positions[group_starts]], np.arange(len(batch) + 1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text_hash": batch["text_hash"],
                        "n_tokens": np.diff(bounds),
                        "head_known": run_sums(head_indices >= 0, bounds),
                        "head_score": np.bincount(
                            doc_indices, log_counts[head_indices]
                        ),
                        "token": to_list_array(
                            tokens[tail_positions[group_starts]], tail_bounds
                        ),
                        "repeats": to_list_array(
                            np.diff(group_starts, append=len(tail_positions)),
                            tail_bounds,
                        ),
                    }
                )

        schema = (
            "doc_id long, text_hash long, n_tokens long, head_known long, head_score double, "
            "token array<long>, repeats array<long>"
        )
        scored_df = select_keyed_texts(docs).mapInArrow(score_batches, schema)
        return scored_df.withColumn("row", F.monotonically_increasing_id())


def count_words(docs: DataFrame) -> WordCounts:
    """Count the occurrences of each token across all texts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            build_token_stream(batch["text"])[0] for batch in split_batches(batches)
        )
        for tokens, counts in iter_partial_counts(streams):
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts_df = docs.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    counts_df = stored(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
    return WordCounts(counts_df, n_tokens or 0, n_distinct)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``text_hash`` that distinguishes texts sharing an id."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def build_token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets that delimit each text."""
    words = tokenize(texts)
    tokens = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def iter_partial_counts(
    streams: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and their counts for each size-bounded batch of the streams."""
    buffer, n_buffered = [], 0
    for keys in streams:
        buffer.append(keys)
        n_buffered += len(keys)
        if n_buffered >= _KEYS_PER_BATCH:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)
