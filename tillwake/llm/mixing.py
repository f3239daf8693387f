"""Mix sources to target weights using capped water-filling and seeded resampling.

Document size is the number of whitespace-delimited words; null or empty text has size 0.
A null source is treated like any other source. Every row is counted, and rows with the same
``doc_id`` (including null) and source get the same number of copies. Empty input produces empty
output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.llm.tables import (
    is_broadcastable,
    salted_join,
    stored,
    with_exclusive_prefix_sum,
)
from tillwake.llm.words import iter_row_slices, tokenize


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that specifies how often each source is repeated.

    ``sources`` has one row per source, with its row ``count``, ``source_size``, ``target`` word
    count, number of full epochs (``whole``) and sampling ``cutoff``. Documents whose seeded hash
    is at or below the cutoff get one extra copy.
    """

    sources: DataFrame
    seed: int

    def account(self, doc_sizes: DataFrame) -> DataFrame:
        """Add source totals, copy counts and sampled word counts to ``compute_document_sizes`` rows."""
        return self._decided(doc_sizes).select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            (F.col("copies") * F.col("row.size")).alias("taken"),
            "copies",
            "row.source",
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus by replicating each row as planned, preserving all columns."""
        explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._decided(docs).select("row", explode_copies).select("row.*")

    def _decided(self, df: DataFrame) -> DataFrame:
        hashed_docs = df.select(
            F.struct("*").alias("row"), "source", _sampling_hash(self.seed)
        )
        copies = F.col("whole") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(
            0
        )
        return _join_sources(hashed_docs, self.sources).withColumn(
            "copies", copies.cast("int")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` per row, materialized so text is read only once."""

    @F.arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    tokenize(texts[row_slice]).counts
                    for row_slice in iter_row_slices(texts)
                ]
            )
        )

    return stored(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate a word budget across sources according to ``weights`` (``source``, ``weight``).

    The budget is ``budget_fraction`` times the total word count. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed proportionally to the others.
    If every source is capped, the mix falls short of the budget. Sources with no positive weight
    or no words contribute nothing. Each source ends up within half a document of its target.
    """
    if budget_fraction < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1."
        )
    weight = F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = stored(
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.count("size").alias("count"), F.sum("size").alias("source_size"), weight)
        .filter(F.col("source_size").isNotNull()),
        "sources",
    )
    source_size = F.col("source_size")
    capacity = (source_size * max_epochs).cast("double")
    words_per_weight = _solve_words_per_weight(sources, capacity, budget_fraction)
    target = F.when(
        F.col("weight") > 0, F.least(capacity, F.col("weight") * words_per_weight)
    ).otherwise(0.0)
    full_epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    targets = sources.withColumns({"target": target, "whole": full_epochs})
    return MixPlan(stored(_with_cutoffs(targets, doc_sizes, seed), "mix"), seed)


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget_fraction: float
) -> float:
    """Solve for the number of words allocated per unit of weight to sources below capacity."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= capacity
        )
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(is_capped).alias("clamped"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.clamped <= n_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = (
            budget_fraction * totals.words - totals.given
        ) / totals.open_weight
        n_capped = totals.clamped


def _with_cutoffs(targets: DataFrame, doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each source's ``cutoff`` by taking documents in hash order to fill its partial epoch."""
    sizes_by_hash = doc_sizes.groupBy("source", _sampling_hash(seed)).agg(
        F.sum("size").alias("size")
    )
    sizes_by_hash = with_exclusive_prefix_sum(
        sizes_by_hash, ["source", "draw"], F.col("size"), "before"
    )
    source_offsets = with_exclusive_prefix_sum(
        targets, ["source"], F.col("source_size"), "source_start"
    )
    midpoint = F.col("before") - F.col("source_start") + F.col("size") / 2
    remaining_words = F.col("target") - F.col("whole") * F.col("source_size")
    return (
        _join_sources(sizes_by_hash, source_offsets)
        .groupBy(*targets.columns)
        .agg(F.max(F.when(midpoint < remaining_words, F.col("draw"))).alias("cutoff"))
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id").alias("draw")


def _join_sources(hashed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on a null-safe source key, broadcasting ``sources`` if small or else salting hot keys."""
    null_safe_key = F.struct("source")
    hashed_docs = hashed_docs.withColumn("source_key", null_safe_key).drop("source")
    sources = sources.withColumn("source_key", null_safe_key)
    if is_broadcastable(sources):
        return hashed_docs.join(F.broadcast(sources), "source_key")
    return salted_join(
        hashed_docs, sources, "source_key", spread_by="draw", sizes=sources
    )
