"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous stage. Every stage except the last returns
documents with the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwake.llm.corpus import read_corpus_table
from tillwake.llm.decontamination import drop_contaminated
from tillwake.llm.mixing import compute_document_sizes
from tillwake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillwake.llm.queries import (
    MIN_QUALITY,
    fit_quality_on_training_folds,
    plan_round_robin_mix,
)
from tillwake.llm.tables import stored
from tillwake.llm.token_shards import write_token_shards
from tillwake.llm.vocabulary import Vocabulary
from tillwake.session import build_session

# Shard output directory. Defaults to a new directory under spark.checkpoint.dir.
SHARD_FOLDER_SETTING = "spark.tillwake.shardFolder"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    model = fit_quality_on_training_folds(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a five-word shingle similarity of 0.8, keeping the lowest ID per group."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``."""
    return plan_round_robin_mix(compute_document_sizes(docs)).repeat(docs)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return their sequence index."""
    out_dir = spark.conf.get(SHARD_FOLDER_SETTING, None)
    return write_token_shards(docs, Vocabulary.read(), out_dir).index(spark)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the shards")
    args = parser.parse_args()
    index_df = run(
        build_session(conf={SHARD_FOLDER_SETTING: args.out_dir}), args.data_dir
    )
    print(f"Wrote {index_df.count()} sequences to {args.out_dir}.")


if __name__ == "__main__":
    main()
