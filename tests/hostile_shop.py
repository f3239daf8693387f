"""Generate a small fuzzed shop dataset with a high rate of edge cases.

Keys and timestamps have low cardinality, so ties, boundary values and collisions are frequent.
One hot key accounts for over a third of each table, duplicate change events have conflicting
payloads, and many messages are deliberately corrupted. All data is synthetic.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import DataFolder, epoch_millis, on_the_wire
from tillwake.model import ColumnType, SourceTable
from tillwake.shop import schema
from tillwake.shop.defaults import LOG_ENDS_AT, TABLES_LOADED_AT

_MINUTES_AGO = (-1, 0, 5, 5, 15, 30, 35, 45, 60, 90, 720, 1440, 2880, 30_000, 120_000)
_NAMES = ("Ana", "ana", "Ana ", "", "Zoë", "Zoë", 'say "hi"\t\\', "\U0001f381", "ｚ")
_TEXT_VALUES = {
    ("orders", "status"): (
        *schema.ORDER_STATUSES,
        "paid",
        "paid",
        "cancelled",
        "PAID",
        "",
    ),
    ("payments", "status"): (
        *schema.PAYMENT_STATUSES,
        "failed",
        "failed",
        "success",
        "failed ",
    ),
    ("payments", "method"): (*schema.PAYMENT_METHODS, "voucher"),
    ("inventory_events", "reason"): (*schema.STOCK_REASONS, "sale", "SALE"),
}
_KEY_CARDINALITIES = {"customers": 8, "products": 14, "orders": 30}
_MALFORMED_VALUES = (None, "", "n/a", "12,50", "soon", " 7", "99999999999999999999")


def build_fuzzed_dataset(path: Path, seed: int, log_files: int = 1) -> DataFolder:
    """Write a fuzzed dataset, with the change log shuffled and split across ``log_files`` files."""
    rng, folder = Random(seed), DataFolder(path)
    for source, name in schema.VERSION_TABLES.items():
        folder.add(
            name, _shuffle_with_duplicates(rng, _random_stored_rows(rng, source))
        )
    log_rows = generate_fuzzed_log(seed)
    for file_index in range(log_files):
        folder.add("change_log", log_rows[file_index::log_files])

    commits = [
        (
            rng.choice(schema.SOURCES).topic,
            rng.randrange(3),
            rng.randrange(150),
            committed_at,
        )
        for committed_at in rng.choices([TABLES_LOADED_AT, LOG_ENDS_AT], k=30)
    ]
    folder.add("consumer_commits", commits)
    source_orders = [
        _random_row(rng, schema.ORDERS, TABLES_LOADED_AT) | {"id": n}
        for n in range(5, 40)
    ]
    folder.add("source_orders", source_orders)
    names = (*_NAMES, "new", "newer", None)
    folder.add("customer_imports", [(n, *rng.choices(names, k=3)) for n in range(60)])
    prices = ("4", "4.5", "4.50", "4.505", "-4.00", "4.\n", *_MALFORMED_VALUES[:3])
    stock_levels = (-1, 0, 5, 9, None)
    folder.add(
        "product_imports",
        [
            (n, *rng.choices(names, k=3), rng.choice(prices), rng.choice(stock_levels))
            for n in range(150)
        ],
    )
    sources_by_topic = {source.topic: source for source in schema.SOURCES}
    rows_to_repair = enumerate(
        rng.choices([row for row in log_rows if row[0] in sources_by_topic], k=2500)
    )
    repairs = [
        (n, *row[:3], _random_message(rng, sources_by_topic[row[0]]))
        for n, row in rows_to_repair
    ]
    folder.add("dead_letter_repairs", repairs)
    return folder


def generate_fuzzed_log(seed: int) -> list[tuple]:
    """Generate change log rows in random order, including duplicates."""
    rng, rows = Random(seed), []
    topics = [(source.topic, source) for source in schema.SOURCES]
    for topic, source in [*topics, ("shop.public.Orders", schema.ORDERS)]:
        for position in rng.sample(range(450), 220):
            offset, partition = divmod(position, 3)
            message = _random_message(rng, source)
            rows.append(
                (topic, partition, offset, None, message, _time(rng, LOG_ENDS_AT))
            )
    return _shuffle_with_duplicates(rng, rows)


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    with_duplicates = [
        *rows,
        *rng.sample(rows, len(rows) // 8),
        *[rows[0]] * (len(rows) // 8),
    ]
    return rng.sample(with_duplicates, len(with_duplicates))


def _key(rng: Random, cardinality: int) -> int:
    return 1 if rng.random() < 0.35 else rng.randrange(cardinality)


def _time(rng: Random, now: datetime) -> datetime:
    jitter = timedelta(milliseconds=rng.choice((-1, 0, 0, 0, 1)))
    return now - timedelta(minutes=rng.choice(_MINUTES_AGO)) + jitter


def _random_row(rng: Random, source: SourceTable, now: datetime) -> dict:
    row = {"id": _key(rng, _KEY_CARDINALITIES.get(source.name, 150))}
    for name, dtype in source.columns.items():
        if dtype is ColumnType.BIGINT:
            row[name] = _key(
                rng, _KEY_CARDINALITIES[name.removesuffix("_id") + "s"] + 2
            )
        elif dtype is ColumnType.INT:
            row[name] = rng.randrange(-5, 6)
        elif dtype is ColumnType.MONEY:
            row[name] = Decimal(rng.choice(("-3.10", "0.00", "9.99", "9.99", "120.50")))
        elif dtype is ColumnType.TEXT:
            row[name] = rng.choice(_TEXT_VALUES.get((source.name, name), _NAMES))
        else:
            row[name] = _time(rng, now)
    return row


def _random_stored_rows(rng: Random, source: SourceTable) -> list[dict]:
    rows_by_key = {}
    for _ in range(200):
        row = _random_row(rng, source, TABLES_LOADED_AT)
        op, event_time = rng.choice("cuuurd"), _time(rng, TABLES_LOADED_AT)
        null_rate = 0.7 if op == "d" else 0.06
        row |= {name: None for name in source.columns if rng.random() < null_rate}
        row |= {
            source.key: row["id"],
            "op": op,
            "is_deleted": int(op == "d"),
            "event_time": event_time,
        }
        # Versions generally increase with event time, but are often out of order.
        time_rank = sum(
            event_time >= TABLES_LOADED_AT - timedelta(minutes=minutes)
            for minutes in _MINUTES_AGO
        )
        row["_version"] = 2 * time_rank + rng.randrange(1, 6)
        rows_by_key[
            (
                row["id"]
                if source.insert_only
                else (row["id"], row["_version"], event_time)
            )
        ] = row
    return list(rows_by_key.values())


def _random_message(rng: Random, source: SourceTable) -> str | None:
    op = rng.choice([*"cccccuuuuurrdd", "t", "U", "", None])
    row = _random_row(rng, source, LOG_ENDS_AT)
    row |= {name: rng.choice(_MALFORMED_VALUES) for name in row if rng.random() < 0.02}
    row |= {
        name: rng.choice((*_NAMES, None)) for name in ("coupon_code", "gift_note", "x")
    }
    for name in rng.sample(list(row)[-3:], 2):
        del row[name]
    captured_at = _time(rng, rng.choice([LOG_ENDS_AT, LOG_ENDS_AT, TABLES_LOADED_AT]))
    payload = {
        "before" if op == "d" else "after": row,
        "op": op,
        "ts_ms": epoch_millis(captured_at) if rng.random() < 0.9 else None,
        "source": {"lsn": rng.choice((*range(28, 36), 0, None)), "txId": _key(rng, 40)},
    }
    message = json.dumps(
        rng.choice([payload, {"payload": payload}]), default=on_the_wire
    )
    malformed = (
        None,
        message[:-1],
        message + "}",
        message + message,
        f"[{message}]",
        message.replace('"', "'"),
    )
    return rng.choice(malformed) if rng.random() < 0.05 else message
