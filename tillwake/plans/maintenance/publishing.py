"""Jobs that publish change messages to downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.model import ColumnType, to_ddl
from tillwake.operators.encoding import assign_log_positions, encode_changes
from tillwake.operators.frames import union_by_name
from tillwake.session import resolve_output_dir
from tillwake.shop.data import open_shop
from tillwake.shop.schema import ORDERS, SOURCES
from tillwake.sources.change_log import (
    LOG_COLUMNS,
    LOG_TABLE,
    LOG_POSITION_KEY,
    read_log,
    filter_subscribed_topics,
)
from tillwake.sources.parquet import table_path


def route_topics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each subscribed topic to its own partition and return message counts for all topics.

    Partitions are written to ``routed/target_table=<table>`` under ``out_dir``, which must not
    contain an earlier run. Payloads are not parsed, so malformed messages are routed too.
    """
    log = read_log(spark, data_dir)
    target_table = F.coalesce(
        *[F.when(F.col("topic") == source.topic, source.name) for source in SOURCES]
    ).alias("target_table")
    output_path = f"{resolve_output_dir(spark, out_dir, 'route_topics')}/routed"
    messages = filter_subscribed_topics(log, SOURCES).distinct()
    messages.select("*", target_table).write.partitionBy("target_table").parquet(
        output_path
    )

    routed = spark.read.schema(
        to_ddl({**LOG_COLUMNS, "target_table": ColumnType.TEXT})
    ).parquet(output_path)
    message_sizes = log.select(
        *LOG_POSITION_KEY, F.octet_length("message").alias("size")
    ).distinct()
    combined = union_by_name(
        [message_sizes, routed.select("topic", F.lit(True).alias("was_routed"))]
    )
    return combined.groupBy("topic").agg(
        target_table,
        F.count("log_offset").alias("messages"),
        F.count("was_routed").alias("routed"),
        total("size").alias("message_bytes"),
    )


def encode_order_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 8,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the stored order changes as a change log for replay or downstream consumers.

    ``out_dir`` must not already contain a log. It can then be used as an ingest job's ``data_dir``.
    """
    shop = open_shop(spark, data_dir)
    changes = assign_log_positions(
        shop.changes(ORDERS), ORDERS.key, partitions, shop.versions(ORDERS)
    )
    messages = encode_changes(changes, ORDERS).select(
        *LOG_COLUMNS, "order_id", "_version"
    )
    output_path = table_path(
        resolve_output_dir(spark, out_dir, "encode_order_changes"), LOG_TABLE
    )
    messages.write.parquet(output_path)
    published = spark.read.schema(messages.schema).parquet(output_path)
    return published.select("order_id", "_version", "topic", "message")
