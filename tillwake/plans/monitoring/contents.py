"""Reports on change log message contents: envelope headers and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.logic import any_of
from tillwake.operators import envelopes
from tillwake.operators.versions import is_not_deleted
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import LOG_POSITION_KEY, read_messages

_HEADER_COLUMNS = (
    "op",
    "id",
    "has_before",
    "has_after",
    "ts_ms",
    "lsn",
    "tx_id",
    "_version",
    "is_deleted",
)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed header of every message that has an operation, across all tables."""
    parsed = envelopes.parse_messages(read_messages(spark, data_dir, SOURCES))
    return (
        parsed.filter(envelopes.has_op())
        .select(*LOG_POSITION_KEY, *_HEADER_COLUMNS)
        .distinct()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in each topic and when each was first and last seen.

    Fields that are not ``declared`` are dropped during ingestion.
    """
    messages = read_messages(spark, data_dir, SOURCES)
    decoded = envelopes.decode_messages(messages, SOURCES, all_fields=True)
    # Values can be large and only a null flag is needed, so keep them out of the shuffle.
    null_flags = F.transform(
        F.array_distinct(F.map_keys("image")),
        lambda name: F.struct(
            name.alias("field"), F.col("image")[name].isNull().alias("is_null")
        ),
    )
    with_null_flags = decoded.filter(envelopes.is_usable()).withColumn(
        "members", null_flags
    )
    fields = (
        envelopes.deduplicate_messages(with_null_flags, SOURCES)
        .filter(is_not_deleted())
        .select("topic", "appended_at", F.inline("members"))
    )
    is_declared = any_of(
        (F.col("topic") == source.topic) & F.col("field").isin("id", *source.columns)
        for source in SOURCES
    )
    return fields.groupBy("topic", "field").agg(
        is_declared.alias("declared"),
        F.count("*").alias("changes"),
        F.count_if("is_null").alias("null_values"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )
