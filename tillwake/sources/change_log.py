"""Change log (CDC) readers for Parquet and Kafka. Each row change is one JSON message."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import from_epoch_millis
from tillwake.model import ColumnType, SourceTable, to_ddl
from tillwake.settings import MAX_BATCH_BYTES, MAX_BATCH_MESSAGES
from tillwake.sources.files import Files
from tillwake.sources.parquet import read_table, table_path

LOG_TABLE = "change_log"
LOG_COLUMNS = {
    "topic": ColumnType.TEXT,
    "partition_no": ColumnType.INT,
    "log_offset": ColumnType.BIGINT,
    "message_key": ColumnType.TEXT,
    "message": ColumnType.TEXT,
    "appended_at": ColumnType.TIME,
}

# Uniquely identifies a message. Rows sharing this key are duplicate reads.
LOG_POSITION_KEY = ("topic", "partition_no", "log_offset")

# Orders messages within a topic.
LOG_SORT_KEY = ("log_offset", "partition_no")

COMMIT_COLUMNS = {
    "topic": ColumnType.TEXT,
    "partition_no": ColumnType.INT,
    "committed_offset": ColumnType.BIGINT,
    "committed_at": ColumnType.TIME,
}


def filter_subscribed_topics(
    messages: DataFrame, sources: Iterable[SourceTable]
) -> DataFrame:
    """Return the rows whose topic belongs to one of ``sources``."""
    return messages.filter(F.col("topic").isin([source.topic for source in sources]))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full change log from ``data_dir``."""
    return read_table(spark, data_dir, LOG_TABLE, LOG_COLUMNS)


def read_messages(
    spark: SparkSession, data_dir: str, sources: Iterable[SourceTable]
) -> DataFrame:
    """Read messages for ``sources`` without a shuffle, so parsing runs as one task per file split."""
    return filter_subscribed_topics(read_log(spark, data_dir), sources)


def stream_messages(
    spark: SparkSession, data_dir: str, sources: Iterable[SourceTable]
) -> DataFrame:
    """Stream messages for ``sources``, picking up new log files as they arrive."""
    path = glob_pattern = table_path(data_dir, LOG_TABLE)
    if Files(spark, path).is_file(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        glob_pattern = f"{path[:-1]}[{path[-1]}]"
    log_df = (
        spark.readStream.schema(to_ddl(LOG_COLUMNS))
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES.get(spark))
        # By default Spark ignores late-arriving files whose timestamp is more than a week old.
        .option("maxFileAge", "36500d")
        .parquet(glob_pattern)
    )
    return filter_subscribed_topics(log_df, sources)


def stream_kafka(
    spark: SparkSession, servers: str, sources: Iterable[SourceTable], **options: str
) -> DataFrame:
    """Stream messages for ``sources`` from Kafka. Requires Spark's Kafka connector."""
    reader = spark.readStream.format("kafka")
    return from_kafka_records(
        reader.load(**kafka_options(spark, servers, sources) | options)
    )


def kafka_options(
    spark: SparkSession, servers: str, sources: Iterable[SourceTable]
) -> dict[str, str]:
    """Build Kafka options that consume each topic from its earliest offset in bounded batches."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(source.topic for source in sources),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES.get(spark)),
        # Parsing is the bottleneck, so don't let a few hot partitions limit parallelism.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the change log schema."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message"),
        from_epoch_millis(F.unix_millis("timestamp")).alias("appended_at"),
    )


def read_committed_offsets(
    spark: SparkSession, data_dir: str, sources: Iterable[SourceTable]
) -> DataFrame:
    """Return the consumer's latest commit per partition, even if an older offset was higher.

    A rewound consumer must resume from the lower offset. The result has one row per
    subscribed topic partition regardless of log size, so it is safe to broadcast.
    """
    commits = filter_subscribed_topics(
        read_table(spark, data_dir, "consumer_commits", COMMIT_COLUMNS), sources
    )
    latest_commit = F.max(F.struct("committed_at", "committed_offset")).alias("newest")
    by_partition = commits.groupBy("topic", "partition_no").agg(latest_commit)
    return by_partition.select("topic", "partition_no", "newest.*")
