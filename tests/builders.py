"""Builders for small test datasets. All names, addresses and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwake.functions.times import EPOCH
from tillwake.model import ColumnType, SourceTable
from tillwake.plans.maintenance.imports import (
    CUSTOMER_IMPORT_COLUMNS,
    PRODUCT_IMPORT_COLUMNS,
)
from tillwake.shop.schema import ORDERS, VERSION_TABLES
from tillwake.sources.change_log import COMMIT_COLUMNS, LOG_COLUMNS
from tillwake.streaming.jobs.repairs import REPAIR_COLUMNS

TABLE_SCHEMAS = {
    **{name: source.stored_columns for source, name in VERSION_TABLES.items()},
    "change_log": LOG_COLUMNS,
    "consumer_commits": COMMIT_COLUMNS,
    "source_orders": {"id": ColumnType.BIGINT, **ORDERS.columns},
    "customer_imports": CUSTOMER_IMPORT_COLUMNS,
    "product_imports": PRODUCT_IMPORT_COLUMNS,
    "dead_letter_repairs": REPAIR_COLUMNS,
}

_ARROW_TYPES = {
    ColumnType.BIGINT: pa.int64(),
    ColumnType.INT: pa.int32(),
    ColumnType.MONEY: pa.decimal128(12, 2),
    ColumnType.TEXT: pa.string(),
    ColumnType.TIME: pa.timestamp("us"),
}


def timestamp_at(time_of_day: str, day: str = "2024-02-01") -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def on_the_wire(value: Decimal | datetime) -> str:
    return f"{value.isoformat()}Z" if isinstance(value, datetime) else str(value)


def make_envelope(
    op: str, row: Mapping, lsn: int | None, event_time: datetime = timestamp_at("10:00")
) -> str:
    """Build a JSON CDC message wrapped in a ``payload`` envelope."""
    images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    payload = {
        **images,
        "op": op,
        "ts_ms": epoch_millis(event_time),
        "source": {"lsn": lsn},
    }
    return json.dumps({"payload": payload}, default=on_the_wire)


class DataFolder:
    """A directory of initially empty Parquet tables. Each append writes one new file."""

    def __init__(self, path: Path):
        self.path = path
        self._next_offset = 0
        for name in TABLE_SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def __str__(self) -> str:
        return str(self.path)

    def add(self, table: str, rows: Iterable[Mapping | tuple]) -> None:
        """Append rows, given as tuples in column order or mappings that may omit columns."""
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
        )
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        ]
        table_dir = self.path / f"{table}.parquet"
        staging_path = self.path / "draft"
        pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):03}.parquet")

    def store(
        self, source: SourceTable, changes: Iterable[tuple[str, Mapping, int, datetime]]
    ) -> None:
        """Append ``(op, row, version, event_time)`` changes to the source's version table."""
        rows = [
            {
                **row,
                source.key: row["id"],
                "op": op,
                "_version": version,
                "event_time": event_time,
            }
            | {"is_deleted": int(op == "d")}
            for op, row, version, event_time in changes
        ]
        self.add(VERSION_TABLES[source], rows)

    def log(
        self,
        source: SourceTable,
        messages: Iterable[str | None],
        timestamp: datetime = timestamp_at("10:00"),
    ) -> None:
        """Append messages to the change log at the next offsets."""
        messages_by_offset = dict(enumerate(messages, self._next_offset))
        self._next_offset += len(messages_by_offset)
        self.log_at(source, messages_by_offset, timestamp)

    def log_at(
        self,
        source: SourceTable,
        messages: Mapping[int, str | None],
        timestamp: datetime = timestamp_at("10:00"),
    ) -> None:
        """Append one change log file with messages at the given offsets."""
        rows = [
            (source.topic, 0, offset, None, message, timestamp)
            for offset, message in messages.items()
        ]
        self.add("change_log", rows)


def order(
    order_id: int, status: str = "paid", amount: str = "10.00", **overrides
) -> dict:
    timestamps = {
        "created_at": timestamp_at("10:00"),
        "updated_at": timestamp_at("10:00"),
    }
    values = {"customer_id": 1, "status": status, "total_amount": Decimal(amount)}
    return {"id": order_id, **values, **timestamps, **overrides}


def make_payment(
    payment_id: int, order_id: int, status: str, created_at: datetime, **overrides
) -> dict:
    values = {
        "order_id": order_id,
        "method": "card",
        "status": status,
        "amount": Decimal("10.00"),
    }
    timestamps = {"created_at": created_at, "updated_at": created_at}
    return {"id": payment_id, **values, **timestamps, **overrides}
