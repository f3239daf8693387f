"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.llm.statements import load_statement

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_lane _lanes _range _weight centre component_id copies count digest draw high id item item_id "
    "kept label low n_tokens rank row score seed seen size slot start target task weight whole"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünï cödé İ ẞ \U0001f381 \x00 nul\x1fbyte  wide",
    "x" * 20_000,
    "ha " * 3_000,
]


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no word sequences."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 11))) for _ in range(n_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given positions."""
    positions = set(positions)
    return [f"new{tag}x{i}" if i in positions else word for i, word in enumerate(words)]


def reference_tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


def read_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def run_statement(name: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for view_name, table in tables.items():
            connection.register(view_name, table)
        return connection.sql(load_statement(name)).to_arrow_table()


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
