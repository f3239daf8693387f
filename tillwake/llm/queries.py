"""Jobs that run each operator on a full table in a corpus folder, using the default settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.llm.corpus import read_corpus_table, is_held_out
from tillwake.llm.decontamination import contamination_report, find_overlaps
from tillwake.llm.labelled_pages import generate_labelled_pages
from tillwake.llm.language_model import train_language_model
from tillwake.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillwake.llm.licenses import scan_licenses
from tillwake.llm.main_text import fit_block_tree, main_text
from tillwake.llm.mixing import MixPlan, compute_document_sizes, plan_mix
from tillwake.llm.near_duplicates import find_near_duplicate_groups
from tillwake.llm.neighbours import find_nearest_neighbours
from tillwake.llm.quality import QualityModel, fit_quality_model
from tillwake.llm.substrings import remove_repeated_passages
from tillwake.llm.tables import with_exclusive_prefix_sum
from tillwake.llm.token_shards import write_token_shards
from tillwake.llm.vocabulary import Vocabulary

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

# One in every N documents is held out from training for model evaluation.
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and its longest overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, overlaps)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    vocabulary: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards and return the sequence index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_token_shards(docs, Vocabulary.read(vocabulary), out_dir).index(spark)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and positions of base phrase matches."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    scanned_docs = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_docs.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the training folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_on_training_folds(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return docs.select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        model.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    doc_sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    return plan_round_robin_mix(doc_sizes).account(doc_sizes)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities under the Bloom and exact add-one unigram models."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    join_key = F.struct("doc_id", "text_hash").alias("row")
    scores = model.score(docs).groupBy(join_key).agg(F.first("score").alias("score"))
    return (
        model.words.score(docs)
        .select(join_key, "*")
        .join(scores, "row")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(model.words.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages from each document and report the removed spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.withColumn("has_repeats", F.col("n_removed_words") > 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at a Jaccard similarity threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, threshold=0.85).drop("n_rows")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    text = main_text("html", fit_block_tree(generate_labelled_pages(spark)))
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each row whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).matches


def fit_quality_on_training_folds(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model to ``labels.quality``, excluding the held-out fold."""
    train_labels = labels.filter(~is_held_out(QUALITY_FOLDS))
    return fit_quality_model(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def plan_round_robin_mix(
    doc_sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> MixPlan:
    """Plan a mix that assigns ``weights`` round-robin to sources sorted by name, nulls last."""
    sources = doc_sizes.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weight = F.get(F.lit(list(weights)), (F.col("rank") % len(weights)).cast("int"))
    return plan_mix(doc_sizes, ranked.select("source", weight.alias("weight")))


JOBS = (
    benchmark_contamination,
    training_shards,
    license_labels,
    quality_scores,
    source_mix,
    language_model_scores,
    repeated_passages,
    near_duplicates,
    page_texts,
    embedding_neighbours,
)
