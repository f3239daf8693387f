"""Validation stage that quarantines invalid messages for consumers of the raw change log."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.operators import envelopes
from tillwake.shop.schema import SOURCES
from tillwake.sources.change_log import LOG_COLUMNS, filter_subscribed_topics
from tillwake.sources.warehouse import TableWrite, append
from tillwake.streaming.ingest import DEAD_LETTERS, append_dead_letters
from tillwake.streaming.progress import define_message_table
from tillwake.streaming.runner import BatchContext, StreamJob

VALID_MESSAGES = define_message_table("usable_messages", LOG_COLUMNS)


class Quarantine(StreamJob):
    """Stores each message once, as valid or as a dead letter. Keeps redeliveries at other offsets."""

    name = "quarantine_dead_letters"
    sources = SOURCES

    def decode(self, messages: DataFrame) -> DataFrame:
        decoded = envelopes.decode_messages(
            filter_subscribed_topics(messages, self.sources), self.sources
        )
        return decoded.filter(F.col("verdict") != envelopes.SKIPPED).select(
            *LOG_COLUMNS, "verdict"
        )

    def writes(self, decoded: DataFrame, batch: BatchContext) -> Iterator[TableWrite]:
        messages = batch.keep(decoded.distinct())
        valid_messages = messages.filter(envelopes.is_usable()).drop("verdict")
        yield append_dead_letters(messages, batch)
        yield append(
            VALID_MESSAGES, batch.unseen_messages(VALID_MESSAGES, valid_messages)
        )


QUARANTINE = Quarantine()


def quarantine_dead_letters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the log into valid messages and dead letters; return the latter with error reasons."""
    return QUARANTINE.catch_up(spark, data_dir, out_dir).read(DEAD_LETTERS)
