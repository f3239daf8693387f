"""Tuning settings read from the session. They control how work is split and never alter results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024**2
GIB = 1024**3


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration entry with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per slice when a skewed key is split across tasks in proportion to its row count.
MIN_SLICE_ROWS = IntSetting("spark.tillwake.minSliceRows", 256)

# Maximum number of lookup keys to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = IntSetting("spark.tillwake.maxBroadcastKeys", 2_000_000)

# Maximum bytes per micro-batch from a file-based change log. A batch reads at least one file.
MAX_BATCH_BYTES = IntSetting("spark.tillwake.maxBatchBytes", 256 * GIB)

# Maximum number of Kafka messages per micro-batch.
MAX_BATCH_MESSAGES = IntSetting("spark.tillwake.maxBatchMessages", 200_000_000)

# A stream compacts a table's small parts once this many of similar size have accumulated.
MERGE_FAN_IN = IntSetting("spark.tillwake.mergeFanIn", 16)
