"""Schema definitions for change data capture (CDC) source tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum


class ColumnType(StrEnum):
    """Supported source column types. Each value is the Spark type used to store it."""

    BIGINT = "bigint"
    INT = "int"
    MONEY = "decimal(12,2)"
    TEXT = "string"
    TIME = "timestamp_ntz"


VERSION_COLUMNS = {
    "_version": ColumnType.BIGINT,
    "is_deleted": ColumnType.INT,
    "op": ColumnType.TEXT,
    "event_time": ColumnType.TIME,
}


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source database table and its CDC topic.

    Attributes:
        name: The table name in the source database.
        topic: The topic that its change messages are published to.
        key: The column name under which the source's ``id`` is stored.
        columns: The captured non-key columns.
        insert_only: Whether the table is append-only, so that updates and deletes are ignored.
        later_columns: String columns that the source may add at any time (schema evolution).
    """

    name: str
    topic: str
    key: str
    columns: Mapping[str, ColumnType]
    insert_only: bool = False
    later_columns: tuple[str, ...] = ()

    @property
    def ops(self) -> tuple[str, ...]:
        """The CDC operations to ingest: c = insert, r = snapshot read, u = update, d = delete."""
        return ("c", "r") if self.insert_only else ("c", "r", "u", "d")

    @property
    def stored_columns(self) -> dict[str, ColumnType]:
        """The schema of a stored change record. Insert-only tables have no version columns."""
        version_columns = {} if self.insert_only else VERSION_COLUMNS
        return {self.key: ColumnType.BIGINT, **self.columns, **version_columns}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
