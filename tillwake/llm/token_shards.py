"""Write a tokenized corpus as binary shards, pre-shuffled into training order.

Documents are terminated with an EOS token, concatenated in a pseudorandom order seeded by the key,
and split into fixed-length sequences. A Feistel permutation maps each sequence to a slot (its
position in training order), and each range of slots is written as a headerless file of
little-endian token IDs. A trainer reads the files sequentially and can resume from any slot with a
single seek. The output bytes depend on the input rows and the key, never on the partitioning.

Every row is written, including duplicates. Null or empty text produces only an EOS token, and
invalid UTF-8 bytes are replaced with U+FFFD. The last sequence is padded with EOS tokens, and an
empty table produces a manifest with no shards.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    ranges,
    run_starts,
    run_sums,
)
from tillwake.llm.feistel import FeistelPermutation
from tillwake.llm.tables import (
    SMALL_ARROW_BATCHES,
    create_scratch_folder,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from tillwake.llm.vocabulary import Vocabulary
from tillwake.llm.words import split_batches
from tillwake.session import configured, resolve_output_dir
from tillwake.sources.files import Files

MANIFEST_FILENAME = "manifest.json"
_SHARD_NAME_FORMAT = "shard-%08d.bin"

_INDEX_SCHEMA = (
    "slot long, sequence long, shard long, byte_offset long, n_tokens long, "
    "doc_ids array<long>, doc_tokens array<long>, crc32 long"
)

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000

# Clean up shuffle files eagerly; otherwise they stay on disk until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TokenShards:
    """Manifest metadata and read access for a directory of token shards."""

    folder: str
    index_name: str
    vocabulary: str
    dtype: str
    end_id: int
    key: int
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        """Load the manifest from a directory URI or absolute path. No Spark session is required."""
        fs, path = _resolve_filesystem(f"{folder}/{MANIFEST_FILENAME}")
        with fs.open_input_stream(path) as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, shard_id: int) -> tuple[FileSystem, str]:
        """Return the filesystem and path of a shard."""
        return _resolve_filesystem(f"{self.folder}/{_SHARD_NAME_FORMAT % shard_id}")

    def index(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot with its location, documents, their token counts and a checksum."""
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder}/{self.index_name}"
        )
        return index_df.withColumn("file", F.format_string(_SHARD_NAME_FORMAT, "shard"))

    def read(self, from_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``from_slot``."""
        first_shard, slot_offset = divmod(
            min(from_slot, self.n_sequences), self.sequences_per_shard
        )
        for shard_id in range(first_shard, self.n_shards):
            fs, path = self.locate(shard_id)
            with fs.open_input_file(path) as file:
                file.seek(slot_offset * self.stride if shard_id == first_shard else 0)
                while sequence_bytes := file.read(self.stride):
                    yield np.frombuffer(sequence_bytes, self.dtype)


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    out_dir: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    waves: int = 2,
) -> TokenShards:
    """Tokenize ``docs`` once, shuffle the token IDs once and write the shards, index and manifest.

    ``out_dir`` must be on a filesystem that executors can write to through PyArrow. Task retries
    are idempotent. The manifest is written last and acts as the commit marker: a directory that
    has one raises ``FileExistsError``, while a directory without one can be rewritten.

    Shards are written in up to ``waves`` passes. Each wave rescans the staged token IDs, shuffles
    only those for its own shards and then deletes its shuffle files, so more waves reduce peak
    disk usage on the executors.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive."
        )
    spark = docs.sparkSession
    folder = resolve_output_dir(spark, out_dir, "token-shards")
    files = Files(spark, folder)
    if files.exists(f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} holds finished shards.")
    tokenizer = vocabulary.load()
    dtype = "<u2" if tokenizer.size <= 2**16 else "<u4"

    tokenized_df = _tokenize_documents(docs, vocabulary, dtype)
    with configured(spark, SMALL_ARROW_BATCHES), _bucket_without_shuffle(
        tokenized_df
    ) as tokens_df:
        shards = TokenShards(
            folder=files.qualified(folder),
            index_name=f"index-{uuid.uuid4().hex}",
            vocabulary=vocabulary.name,
            dtype=dtype,
            end_id=tokenizer.end_id,
            key=key,
            n_tokens=tokens_df.agg(F.sum("n_tokens")).first()[0] or 0,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
        )
        with_offsets_df = tokens_df.join(
            _compute_stream_offsets(tokens_df, key).hint("shuffle_hash"),
            ["task", "row"],
        )
        for shard_range in _split_into_ranges(max(shards.n_shards, 1), waves):
            index_df = _write_shard_ranges(
                _split_at_sequence_bounds(with_offsets_df, shards, shard_range),
                shards,
                shard_range,
            )
            with configured(spark, _SHUFFLE_CLEANUP_CONF):
                index_df.write.mode("append").parquet(f"{folder}/{shards.index_name}")
    manifest = {
        name: value for name, value in asdict(shards).items() if name != "folder"
    }
    files.publish_text(f"{folder}/{MANIFEST_FILENAME}", json.dumps(manifest, indent=2))
    return shards


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI or absolute path to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe=":/@")
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, dtype: str
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.load()
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            token_ids = [
                np.array(tokenizer.encode_document(text), dtype) for text in texts
            ]
            lengths = np.array([len(doc_token_ids) for doc_token_ids in token_ids])
            tokens = to_binary_array(
                np.concatenate(token_ids), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, "tokens": tokens}
            )

    return (
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(tokenize_batches, "doc_id long, n_tokens long, tokens binary")
        .withColumn("digest", F.xxhash64("tokens"))
    )


@contextmanager
def _bucket_without_shuffle(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a table bucketed by source partition ID, which requires no shuffle.

    A later join on (``task``, ``row``) then shuffles only the other side.
    """
    spark = rows.sparkSession
    table_name = f"tillwake_tokens_{uuid.uuid4().hex}"
    join_keys = {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    keyed_df = rows.withColumns(join_keys)
    keyed_df.write.bucketBy(
        min(get_shuffle_partitions(spark), _MAX_BUCKETS), "task"
    ).saveAsTable(
        table_name,
        format="parquet",
        path=create_scratch_folder(spark, "tokens"),
        compression="zstd",
    )
    try:
        with configured(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _compute_stream_offsets(tokens_df: DataFrame, key: int) -> DataFrame:
    """Compute each row's start offset in the token stream. Duplicates are shuffled independently."""
    metadata_df = tokens_df.select("task", "row", "doc_id", "digest", "n_tokens")
    ranked_df = with_exclusive_prefix_sum(
        metadata_df, ["doc_id", "digest"], F.lit(1), "rank"
    )
    hashed_df = ranked_df.select(
        "task", "row", "n_tokens", F.xxhash64(F.lit(key), "rank").alias("draw")
    )
    return with_exclusive_prefix_sum(
        hashed_df, ["draw"], F.col("n_tokens"), "start"
    ).drop("n_tokens", "draw")


def _split_into_ranges(count: int, max_ranges: int) -> list[range]:
    size = -(-count // max_ranges)
    return [range(start, min(start + size, count)) for start in range(0, count, size)]


def _split_at_sequence_bounds(
    with_offsets_df: DataFrame, shards: TokenShards, shard_range: range
) -> DataFrame:
    """Split documents into segments at sequence boundaries.

    Return the segments in ``shard_range``, each with its slot and its token offset within the
    sequence (``place``).
    """
    seq_len = shards.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_starts = np.asarray(batch["start"])
            doc_ends = doc_starts + np.asarray(batch["n_tokens"])
            segment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
            doc_indices = np.repeat(np.arange(len(batch)), segment_counts)
            sequence_ids = ranges(doc_starts // seq_len, segment_counts)
            offsets = np.maximum(doc_starts[doc_indices] - sequence_ids * seq_len, 0)
            segment_lengths = (
                np.minimum(doc_ends[doc_indices] - sequence_ids * seq_len, seq_len)
                - offsets
            )
            slots = shards.order.forward(sequence_ids)
            shard_ids = slots // shards.sequences_per_shard
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "slot": slots,
                    "place": offsets,
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "tokens": to_binary_array(
                        from_binary_array(batch["tokens"], shards.dtype),
                        lengths_to_offsets(segment_lengths),
                    ),
                }
            ).filter((shard_ids >= shard_range.start) & (shard_ids < shard_range.stop))

    return with_offsets_df.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        split_documents, "shard long, slot long, place long, doc_id long, tokens binary"
    )


def _write_shard_ranges(
    segments_df: DataFrame, shards: TokenShards, shard_range: range
) -> DataFrame:
    """Range-partition segments by shard and return an index DataFrame that writes them when run.

    Slots are contiguous, so balanced ranges of whole shards can be computed without sampling.
    """
    n_partitions = min(
        len(shard_range), get_shuffle_partitions(segments_df.sparkSession)
    )

    def sort_and_write(segments: pa.Table) -> pa.Table:
        return _write_shard(
            segments.sort_by([("slot", "ascending"), ("place", "ascending")]), shards
        )

    return (
        segments_df.withColumn(
            "range",
            F.expr(
                f"int((shard - {shard_range.start}) * {n_partitions} div {len(shard_range)})"
            ),
        )
        .repartitionById(n_partitions, "range")
        .groupBy("range", "shard")
        .applyInArrow(sort_and_write, _INDEX_SCHEMA)
    )


def _write_shard(segments: pa.Table, shards: TokenShards) -> pa.Table:
    """Atomically write one shard from its sorted segments and return its index rows."""
    slots = segments["slot"].to_numpy()
    offsets = segments["place"].to_numpy()
    slot_bounds = np.append(run_starts(slots), len(slots))
    sequences = np.full(
        (len(slot_bounds) - 1, shards.sequence_length), shards.end_id, shards.dtype
    )
    segment_lengths = np.empty(len(slots), np.int64)
    for i, token_bytes in enumerate(segments["tokens"]):
        segment = np.frombuffer(token_bytes.as_buffer(), shards.dtype)
        sequences[slots[i] - slots[0], offsets[i] : offsets[i] + len(segment)] = segment
        segment_lengths[i] = len(segment)

    shard_id = slots[0] // shards.sequences_per_shard
    fs, path = shards.locate(shard_id)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(sequences)
    fs.move(temp_path, path)

    unique_slots = slots[slot_bounds[:-1]]
    return pa.table(
        {
            "slot": unique_slots,
            "sequence": shards.order.backward(unique_slots),
            "shard": np.full(len(sequences), shard_id),
            "byte_offset": np.arange(len(sequences)) * shards.stride,
            "n_tokens": run_sums(segment_lengths, slot_bounds),
            "doc_ids": pa.ListArray.from_arrays(
                slot_bounds, segments["doc_id"].combine_chunks()
            ),
            "doc_tokens": pa.ListArray.from_arrays(slot_bounds, segment_lengths),
            "crc32": [zlib.crc32(sequence) for sequence in sequences],
        }
    )
