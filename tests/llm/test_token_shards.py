import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_rows,
    text_of,
    with_conflicting_columns,
)
from tests.support import STATIC_SHUFFLE_CONF
from tillwake.llm.feistel import FeistelPermutation
from tillwake.llm.queries import training_shards
from tillwake.llm.token_shards import TokenShards, write_token_shards
from tillwake.llm.vocabulary import Vocabulary
from tillwake.session import configured
from tillwake.sources.files import Files

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a<|endoftext|>b",
            " " * 30_000,
            text_of(generate_words("long", 9_000)),
        ]
    ),
    *[(n, text_of(generate_words(n, n))) for n in range(20, 80)],
    *[(99, "the same row again")] * 30,
    (None, "no id"),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 300}


def decode_documents(shards: TokenShards) -> Counter:
    sequences_by_slot = np.stack(list(shards.read()))
    tokens = sequences_by_slot[
        shards.order.forward(np.arange(shards.n_sequences))
    ].ravel()
    assert (tokens[shards.n_tokens :] == shards.end_id).all()
    end_offsets = np.flatnonzero(tokens[: shards.n_tokens] == shards.end_id)
    decode = Vocabulary.read().load().decode
    return Counter(
        decode(ids[:-1].tolist()) for ids in np.split(tokens, end_offsets + 1)[:-1]
    )


def read_shard_bytes(folder: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("shard-*"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("shards") / "a folder"
    docs = with_conflicting_columns(documents(spark, ROWS))
    write_token_shards(docs, Vocabulary.read(), str(folder), **SMALL_SHARD_OPTIONS)
    return folder


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_feistel_permutation_is_invertible(size):
    permutation = FeistelPermutation(size, key=3)
    values = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(values)), values)
    assert np.array_equal(permutation.backward(permutation.forward(values)), values)


def test_permutation_depends_on_key_and_decorrelates_adjacent_values():
    values = np.arange(20_000)
    perm_a, perm_b = (FeistelPermutation(10**12, key).forward(values) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([values[1:], perm_a[1:], perm_a[:-1], perm_b[1:]]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="0 to 4"):
        FeistelPermutation(5, 0).forward([5])


def test_all_rows_round_trip_through_shard_files(written):
    shards = TokenShards.open(str(written))
    assert decode_documents(shards) == Counter(text or "" for _, text in ROWS)
    *full_shard_sizes, last_shard_size = map(len, read_shard_bytes(written))
    assert set(full_shard_sizes) == {300 * 64 * 2}
    assert last_shard_size % (64 * 2) == 0


def test_reading_resumes_at_any_slot(written):
    shards = TokenShards.open(str(written))
    all_sequences = [sequence.tolist() for sequence in shards.read()]
    for slot in (1, 299, 300, 301, shards.n_sequences - 1, shards.n_sequences + 5):
        assert [sequence.tolist() for sequence in shards.read(slot)] == all_sequences[
            slot:
        ]


def test_index_matches_shard_files(spark, written):
    shards = TokenShards.open(str(written))
    token_counts = Counter()
    index = shards.index(spark).orderBy("slot").collect()
    assert [entry.slot for entry in index] == list(range(shards.n_sequences))
    for entry in index:
        content = (written / entry.file).read_bytes()[entry.byte_offset :][
            : shards.stride
        ]
        assert zlib.crc32(content) == entry.crc32
        for doc_id, count in zip(entry.doc_ids, entry.doc_tokens, strict=True):
            token_counts[doc_id] += count
    encode = Vocabulary.read().load().encode_document
    assert token_counts == sum(
        (Counter({n: len(encode(text))}) for n, text in ROWS), Counter()
    )


def test_output_is_deterministic_across_partitioning_and_retries(
    spark, written, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made to fail")

    docs = documents(spark, ROWS[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Files, "publish_text", fail_publish)
        write_token_shards(
            docs, Vocabulary.read(), str(tmp_path), key=1, **SMALL_SHARD_OPTIONS
        )
    assert read_shard_bytes(tmp_path) != read_shard_bytes(written)
    with configured(spark, STATIC_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": 2}):
        write_token_shards(
            docs, Vocabulary.read(), str(tmp_path), **SMALL_SHARD_OPTIONS
        )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, Vocabulary.read(), str(tmp_path))


def test_empty_input_produces_no_shards(spark):
    shards = write_token_shards(documents(spark, []), Vocabulary.read())
    assert (shards.n_shards, list(shards.read()), shards.index(spark).count()) == (
        0,
        [],
        0,
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_each_vocabulary_format_round_trips(name):
    codec = Vocabulary.read(str(Path(os.environ["TOKENIZER_DIR"], name))).load()
    text = "Grüße, <|endoftext|> and </s> \U0001f381"
    *token_ids, end_id = codec.encode_document(text)
    assert end_id == codec.end_id < codec.size
    assert end_id not in token_ids
    assert codec.decode(token_ids) == text


def test_full_corpus_round_trips(spark, corpus, out_dir):
    index = training_shards(spark, str(corpus), out_dir=out_dir)
    shards = TokenShards.open(out_dir)
    assert index.count() == shards.n_sequences
    texts = Counter(text for (text,) in read_rows(corpus, "documents", "text"))
    assert decode_documents(shards) == texts
