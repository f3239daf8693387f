"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes a subset of the words in a window. Document seeds are joined with benchmark
seeds to generate candidates, which are verified by comparing the words around each hit.

Text is lowercased and tokenized on ASCII punctuation and whitespace; word positions are zero-based.
Null and empty texts never match. Rows with the same ``doc_id``, including null, are evaluated as a
group. Benchmark items are deduplicated by text, keeping the smallest ``item_id``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import (
    to_unsigned_hashes,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_starts,
    scale_to_range,
    window_hashes,
)
from tillwake.llm.bloom import might_contain, key_bitmasks
from tillwake.llm.tables import salted_join, stored, filter_by_doc_ids
from tillwake.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    split_batches,
    tokenize,
)

# The Bloom filter uses four cells per benchmark seed, capped at 64 MiB. Hitting the cap only
# sends more false positives to the join.
_CELLS_PER_SEED = 4
_MAX_FILTER_CELLS = 1 << 23

# The hits in one excerpt span at most this many words, regardless of the length of the overlap.
_EXCERPT_WORDS = 512


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if at least ``agreeing`` of ``window`` aligned words match.

    Items shorter than ``agreeing`` must match in full, and items shorter than ``min_item_words``
    are ignored as too generic. In a mask, 1 marks a hashed word. For any four substitutions in 17
    words, at least one default mask avoids them all, so the defaults give no false negatives.
    """

    window: int = 17
    agreeing: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "1100011011",
        "10110100011",
        "11000010001011",
    )

    def seeds(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each mask, yield the seed starting at each word and whether it fits in its text."""
        remaining = words.remaining
        for mask_index, mask in enumerate(self.masks):
            positions = [position for position, bit in enumerate(mask) if bit == "1"]
            yield window_hashes(hashes, positions, mask_index), remaining >= len(mask)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps an item (``item_id``, ``text``).

    ``first_word`` and ``last_word`` bound the overlap in the document, and ``verbatim`` is true if
    that span matches exactly. The corpus is scanned once; only excerpts around hits are shuffled.
    """
    items = stored(_prepare_benchmark_items(benchmark, rule), "benchmark-items")
    item_seeds = items.select("item", F.inline(F.arrays_zip("seed", "item_place")))
    excerpts = stored(
        _extract_candidate_excerpts(docs, _build_seed_filter(item_seeds), rule),
        "excerpts",
    )
    doc_seeds = excerpts.select("excerpt", F.inline(F.arrays_zip("seed", "place")))
    alignments = (
        salted_join(doc_seeds, item_seeds, "seed", spread_by="excerpt")
        .select(
            "excerpt", "item", (F.col("place") - F.col("item_place")).alias("shift")
        )
        .distinct()
    )
    candidate_pairs = salted_join(
        alignments.join(excerpts.drop("seed", "place"), "excerpt"),
        items.drop("seed", "item_place"),
        "item",
        spread_by="excerpt",
        sizes=alignments.groupBy("item").count(),
    )
    return (
        _verify_alignments(candidate_pairs, rule)
        .groupBy("doc_id", "item_id", "alignment")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.bool_and("verbatim").alias("verbatim"),
        )
        .drop("alignment")
    )


def contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's contamination flag, number of matched items and longest overlap."""
    length = F.col("last_word") - F.col("first_word") + 1
    longest = F.min(F.struct(-length, "item_id", "first_word", "last_word", "verbatim"))
    overlap_stats = overlaps.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), longest.alias("longest")
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *(
                f"longest.{name}"
                for name in ("item_id", "first_word", "last_word", "verbatim")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap any ``benchmark`` item, preserving all columns."""
    contaminated_ids = find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    return filter_by_doc_ids(
        docs, stored(contaminated_ids, "contaminated"), "left_anti"
    )


def _valid_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    words = tokenize(pc.utf8_lower(texts), NON_ALPHANUMERIC_BYTES)
    return words, words.hashes(fold_case=False)


def _select_seeds(
    seeds_by_mask: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected seeds of all masks and their start positions, sorted by position."""
    seeds = np.concatenate([seeds[selected] for seeds, selected in seeds_by_mask])
    positions = np.concatenate(
        [np.flatnonzero(selected) for _, selected in seeds_by_mask]
    )
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _prepare_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, hashes = _tokenize_and_hash(batch["text"])
            seeds, positions = _select_seeds(list(rule.seeds(words, hashes)))
            offsets = np.searchsorted(positions, words.bounds)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": to_list_array(hashes, words.bounds),
                    "seed": to_list_array(seeds, offsets),
                    "item_place": to_list_array(
                        positions - words.bounds[words.owners[positions]], offsets
                    ),
                }
            )

    schema = (
        "item_id long, item_words array<long>, seed array<long>, item_place array<long>"
    )
    return (
        benchmark.groupBy(_valid_text())
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .mapInArrow(hash_items, schema)
        .filter(F.size("item_words") >= rule.min_item_words)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, merging its cells with a shuffle."""
    n_cells = min(_CELLS_PER_SEED * item_seeds.count() + 1, _MAX_FILTER_CELLS)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = to_unsigned_hashes(batch["seed"])
            yield pa.record_batch(
                {
                    "cell": scale_to_range(seeds, n_cells),
                    "bits": key_bitmasks(seeds).view("i8"),
                }
            )

    merged = (
        item_seeds.select("seed")
        .mapInArrow(compute_bitmasks, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[merged["cell"].to_numpy()] = to_unsigned_hashes(merged["bits"])
    return cells


def _extract_candidate_excerpts(
    docs: DataFrame, seed_filter: np.ndarray, rule: OverlapRule
) -> DataFrame:
    """Extract each cluster of Bloom filter hits, with one window of context on either side."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, hashes = _tokenize_and_hash(batch["text"])
            seeds_by_mask = rule.seeds(words, hashes)
            seeds, hits = _select_seeds(
                [
                    (seeds, in_bounds & might_contain(broadcast_filter.value, seeds))
                    for seeds, in_bounds in seeds_by_mask
                ]
            )
            hit_rows = np.searchsorted(words.bounds, hits, "right") - 1
            cluster_ids = np.cumsum(np.diff(hits, prepend=0) > 2 * rule.window)
            first_hits = run_starts(
                hit_rows, cluster_ids, (hits - words.bounds[hit_rows]) // _EXCERPT_WORDS
            )
            offsets = np.append(first_hits, len(hits))
            doc_rows = hit_rows[first_hits]
            start = np.maximum(hits[first_hits] - rule.window, words.bounds[doc_rows])
            end = np.minimum(
                hits[offsets[1:] - 1] + rule.window, words.bounds[doc_rows + 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_rows),
                    "start": start - words.bounds[doc_rows],
                    "words": to_list_array(
                        hashes[ranges(start, end - start)],
                        lengths_to_offsets(end - start),
                    ),
                    "seed": to_list_array(seeds, offsets),
                    "place": to_list_array(
                        hits - np.repeat(start, np.diff(offsets)), offsets
                    ),
                }
            )

    schema = "doc_id long, start long, words array<long>, seed array<long>, place array<long>"
    return (
        docs.select(F.col("doc_id").cast("long"), _valid_text())
        .mapInArrow(extract_excerpts, schema)
        .withColumn("excerpt", F.monotonically_increasing_id())
    )


def _verify_alignments(candidate_pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the alignments that have enough matching words within a single window."""
    excerpt_offset = F.greatest("shift", F.lit(0))
    doc_words = F.slice("words", excerpt_offset + 1, F.size("words"))
    item_words = F.slice(
        "item_words", excerpt_offset - F.col("shift") + 1, F.size("words")
    )
    comparisons = candidate_pairs.select(
        "doc_id",
        "item_id",
        (F.col("start") + F.col("shift")).alias("alignment"),
        (F.col("start") + excerpt_offset).alias("start"),
        F.least(F.size("item_words"), F.lit(rule.agreeing)).alias("needed"),
        F.zip_with(
            doc_words, item_words, lambda left, right: left.eqNullSafe(right)
        ).alias("equal"),
    )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(np.asarray(batch["equal"].value_lengths()))
            match_positions = np.flatnonzero(
                batch["equal"].flatten().to_numpy(zero_copy_only=False)
            )
            match_rows = np.searchsorted(offsets, match_positions, "right") - 1
            ends = (
                np.arange(len(match_positions))
                + np.asarray(batch["needed"])[match_rows]
                - 1
            )
            starts = np.flatnonzero(
                ends < np.searchsorted(match_positions, offsets[match_rows + 1])
            )
            starts = starts[
                match_positions[ends[starts]] - match_positions[starts] < rule.window
            ]
            run_offsets = np.append(run_starts(match_rows[starts]), len(starts))
            first = starts[run_offsets[:-1]]
            last = ends[starts[run_offsets[1:] - 1]]
            span_rows = match_rows[first]
            doc_offsets = np.asarray(batch["start"])[span_rows] - offsets[span_rows]
            yield pa.record_batch(
                {
                    name: batch[name].take(span_rows)
                    for name in ("doc_id", "item_id", "alignment")
                }
                | {
                    "first_word": doc_offsets + match_positions[first],
                    "last_word": doc_offsets + match_positions[last],
                    "verbatim": match_positions[last] - match_positions[first]
                    == last - first,
                }
            )

    span_schema = "first_word long, last_word long, verbatim boolean"
    return comparisons.mapInArrow(
        find_spans, f"doc_id long, item_id long, alignment long, {span_schema}"
    )
