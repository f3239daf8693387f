"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are reduced to one representative, however many there are.
2. MinHash LSH assigns the sets to buckets. Each member gets one candidate edge to the bucket's
   smallest id, forming a star graph, so a set has at most one outgoing edge per band. Candidate
   edges are verified against the full shingle sets.
3. Two members of a star may be similar even if one of them is not similar to the centre. When a
   star spans several components, an exact search recovers the missing edges (``star_remainders``).

Text is split on whitespace and A-Z is lowercased. Documents with null text or no words never
match. Rows with the same ``doc_id`` are treated as one document, using the text whose shingle set
has the smallest digest. Rows with a null ``doc_id`` are excluded from matching.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import to_list_array
from tillwake.llm.components import connected_components
from tillwake.llm.minhash import (
    OnePermutationHasher,
    choose_rows_per_band,
    build_shingle_sets,
)
from tillwake.llm.star_remainders import is_similar, merge_similar_components
from tillwake.llm.tables import salted_join, stored, filter_by_doc_ids
from tillwake.llm.words import split_batches


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    bands: int = 32,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and row count ``n_rows`` per document.

    Documents are linked if their Jaccard similarity is at least ``threshold``. Each component is
    identified by its smallest ``doc_id``, which is the document kept. Links have no false
    positives. The false negative rate is about ``miss_rate`` at the threshold and much lower
    above it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    hasher = OnePermutationHasher(
        bands, choose_rows_per_band(threshold, bands, miss_rate)
    )
    sketches = stored(_compute_sketches(docs, shingle_size, hasher), "sketches")
    representatives = stored(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("count"),
            F.first("buckets").alias("buckets"),
        ),
        "distinct-sets",
    )
    star_edges = stored(_build_star_edges(representatives), "stars")
    candidate_ids = star_edges.select(
        F.explode(F.array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    shingle_sets = stored(
        _compute_full_shingle_sets(
            filter_by_doc_ids(docs, candidate_ids), shingle_size
        ),
        "shingles",
    )

    exact_threshold = Fraction(str(threshold))
    components = connected_components(
        _verify_candidate_pairs(star_edges, shingle_sets, exact_threshold)
    )
    components = merge_similar_components(
        star_edges, components, shingle_sets, exact_threshold
    )

    groups = representatives.join(
        components, F.col("doc_id") == F.col("high"), "left"
    ).select("digest", F.coalesce("low", "doc_id").alias("group"))
    component_id = F.coalesce("group", "doc_id")
    return salted_join(
        sketches, groups, "digest", "doc_id", sizes=representatives, how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per component in ``groups``, keeping null ``doc_id`` rows."""
    duplicates = stored(
        groups.filter(~F.col("kept") | (F.col("n_rows") > 1)), "surplus"
    )
    duplicate_id_rows = filter_by_doc_ids(docs, duplicates.filter("kept"))
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    return filter_by_doc_ids(docs, duplicates, "left_anti").union(
        deduplicated.select("row.*")
    )


def _compute_sketches(
    docs: DataFrame, shingle_size: int, hasher: OnePermutationHasher
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            offsets = np.arange(len(batch) + 1) * hasher.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": shingle_sets.digests(),
                    "n_shingles": shingle_sets.sizes,
                    "buckets": to_list_array(
                        hasher.buckets(shingle_sets).ravel(), offsets
                    ),
                }
            )

    min_sketch = F.min(F.struct("digest", "n_shingles", "buckets"))
    return (
        docs.mapInArrow(
            sketch_partition,
            "doc_id long, digest binary, n_shingles long, buckets array<long>",
        )
        .groupBy("doc_id")
        .agg(min_sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .select("doc_id", "sketch.*", "n_rows")
    )


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = stored(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("count"))
        .filter(F.col("count") > 1),
        "buckets",
    )
    edges = salted_join(
        members, shared_buckets, "bucket", spread_by="doc_id", sizes=shared_buckets
    )
    return (
        edges.filter(F.col("doc_id") != F.col("centre"))
        .select("centre", "doc_id")
        .distinct()
    )


def _compute_full_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": shingle_sets.digests(),
                    "shingles": to_list_array(shingle_sets.values, shingle_sets.bounds),
                }
            )

    return (
        docs.mapInArrow(
            shingle_partition, "doc_id long, digest binary, shingles array<long>"
        )
        .groupBy("doc_id")
        .agg(F.min_by("shingles", "digest").alias("shingles"))
        .withColumn("size", F.size("shingles").cast("long"))
    )


def _verify_candidate_pairs(
    star_edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = salted_join(
        star_edges.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("centre", "centre_shingles", "centre_size"),
        "centre",
        spread_by="doc_id",
        sizes=star_edges.groupBy("centre").count(),
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre_shingles")).cast(
        "long"
    )
    meets_threshold = is_similar(
        intersection_size, F.col("size") + F.col("centre_size"), threshold
    )
    return pairs.filter(meets_threshold).select(
        F.col("doc_id").alias("high"), F.col("centre").alias("low")
    )
