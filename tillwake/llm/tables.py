"""Helpers for intermediate tables and for skew-resistant joins and prefix sums."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.llm.arrays import lengths_to_offsets
from tillwake.session import configured, resolve_output_dir
from tillwake.settings import MAX_BROADCAST_KEYS, IntSetting
from tillwake.sources.files import Files

# Target number of rows per salt bucket for a hot join key.
ROWS_PER_SALT = IntSetting("spark.tillwake.laneRows", 128)

# Only keys with over 1 / MAX_HOT_KEYS of the rows are salted, which bounds the hot key broadcast.
MAX_HOT_KEYS = 100_000

# Spark's default would keep a few copies of 64 MiB of text in every Python worker.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = resolve_output_dir(spark, None, name)
    Files(spark, folder).make_temporary_folder(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, name)
    with configured(spark, SMALL_ARROW_BATCHES):
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a narrow, materialized ``df`` fits the broadcast limit. Triggers a count."""
    return df.count() <= MAX_BROADCAST_KEYS.get(df.sparkSession)


def filter_by_doc_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id`` is in ``ids``, or drop them with ``left_anti``."""
    doc_ids = ids.select(F.col("doc_id").alias("doc_id"))
    condition = docs["doc_id"].eqNullSafe(doc_ids["doc_id"])
    return docs.join(
        F.broadcast(doc_ids) if is_broadcastable(doc_ids) else doc_ids, condition, how
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    sizes: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to distribute their rows across tasks.

    The salt is derived from ``spread_by``, a column that must vary within a key. ``sizes`` can
    supply precomputed per-key row counts for ``df`` in a ``count`` column. Only the lookup rows for
    hot keys are replicated.
    """
    spark = df.sparkSession
    sizes = df.groupBy(join_key).count() if sizes is None else sizes
    rows_per_salt = ROWS_PER_SALT.get(spark)
    salts_needed = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(4 * get_shuffle_partitions(spark))
    )
    frequent_keys = sizes.filter(F.col("count") > rows_per_salt)
    is_hot = F.col("count") > frequent_keys.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
    hot_keys = F.broadcast(
        frequent_keys.filter(is_hot).select(join_key, salts_needed.alias("_lanes"))
    )
    n_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_key, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [join_key, "_lane"], how).drop("_lane")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``weight`` over preceding rows by ``order_by``.

    Rows are range-partitioned and summed within each partition. Only one total per partition is
    collected to the driver. Range partitioning samples ``df``, so it should be cheap to read twice.
    """
    spark = df.sparkSession
    partitioned = (
        df.withColumn("_weight", weight.cast("long"))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    schema = partitioned.withColumn("_within", F.lit(None).cast("long")).schema
    local_sums = stored(
        partitioned.mapInArrow(_partition_prefix_sums, schema), "ranges"
    )
    totals = local_sums.groupBy("_range").agg(F.sum("_weight").alias("total")).toArrow()
    totals = totals.sort_by("_range")
    offsets = {
        "_range": totals["_range"],
        "_start": lengths_to_offsets(totals["total"].to_numpy())[:-1],
    }
    return local_sums.join(
        F.broadcast(spark.createDataFrame(pa.table(offsets))), "_range"
    ).select(*df.columns, (F.col("_start") + F.col("_within")).alias(output_col))


def _partition_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        prefix_sums = running_total + lengths_to_offsets(np.asarray(batch["_weight"]))
        running_total = prefix_sums[-1]
        yield batch.append_column("_within", pa.array(prefix_sums[:-1]))
