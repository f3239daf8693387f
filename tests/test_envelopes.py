"""Tests for decoding individual CDC messages. The malformed messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.builders import timestamp_at, make_envelope, order
from tests.support import to_tuples
from tillwake.functions.times import EPOCH
from tillwake.model import to_ddl
from tillwake.operators.envelopes import (
    decode_accepted_changes,
    decode_messages,
    extract_source_rows,
)
from tillwake.session import configured
from tillwake.settings import MAX_BATCH_MESSAGES
from tillwake.shop.schema import INVENTORY, ORDERS, PRODUCTS, SOURCES
from tillwake.sources.change_log import (
    LOG_COLUMNS,
    from_kafka_records,
    kafka_options,
    read_log,
)

MILLISECOND = timedelta(milliseconds=1)
TIME = '"2024-02-01T10:00:00Z"'


def make_insert_message(header: str = '"op":"c","ts_ms":5', **fields: str) -> str:
    """Build an order message without a payload wrapper from raw JSON field values."""
    row = {"id": "1", "created_at": TIME, "updated_at": TIME, **fields}
    members = ",".join(f'"{name}" : {text}' for name, text in row.items())
    return f'{{"after":{{{members}}},{header}}}'


VALID_MESSAGE = make_insert_message()

EXPECTED_REJECT_REASONS = {
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "42": "bad_json",
    '""': "bad_json",
    f"[{VALID_MESSAGE}]": "bad_json",
    VALID_MESSAGE[:-1]: "bad_json",
    VALID_MESSAGE + "}": "bad_json",
    VALID_MESSAGE + "]}": "bad_json",
    VALID_MESSAGE + ",": "bad_json",
    VALID_MESSAGE + " and more": "bad_json",
    VALID_MESSAGE + VALID_MESSAGE: "bad_json",
    f"{VALID_MESSAGE},{VALID_MESSAGE}": "bad_json",
    VALID_MESSAGE.replace('"', "'"): "bad_json",
    make_insert_message(total_amount="NaN"): "bad_json",
    make_insert_message(total_amount="1."): "bad_json",
    make_insert_message(total_amount="01.5"): "bad_json",
    make_insert_message(extra='{"deep": tru}'): "bad_json",
    make_insert_message(status='"raw\ttab"'): "bad_json",
    make_insert_message(extra="[" * 1500): "bad_json",
    "{}": "missing_op",
    make_insert_message('"op":null'): "missing_op",
    make_insert_message('"op":""'): "missing_op",
    make_insert_message('"OP":"c"'): "missing_op",
    make_insert_message('"op":"c","ts_ms":5,"payload":{}'): "missing_op",
    make_insert_message('"op":"t"'): "skipped",
    make_insert_message('"op":"C"', id="null"): "skipped",
    make_insert_message(id="null"): "missing_key",
    make_insert_message(id="7.0"): "missing_key",
    make_insert_message(id='" 7"'): "missing_key",
    make_insert_message(id='"7\\n"'): "missing_key",
    make_insert_message(id="9223372036854775808"): "missing_key",
    make_insert_message('"op":"d","ts_ms":5'): "missing_key",
    '{"op":"c","ts_ms":5,"after":[1]}': "missing_key",
    make_insert_message('"op":"c"'): "missing_version",
    make_insert_message('"op":"c","ts_ms":0,"source":{"lsn":-4}'): "missing_version",
    make_insert_message(created_at="null"): "bad_timestamp",
    make_insert_message(created_at="1706781600000"): "bad_timestamp",
    make_insert_message(updated_at='"2024-02-01T10:00:00"'): "bad_timestamp",
    make_insert_message(updated_at='"2024-02-30T10:00:00Z"'): "bad_timestamp",
    make_insert_message(updated_at='"2024-02-01T10:00:00+25:00"'): "bad_timestamp",
    make_insert_message(updated_at='"2024-02-01T10:00:00.1234567Z"'): "bad_timestamp",
    f" \n{VALID_MESSAGE}\t": "usable",
    f'{{"schema":{{}},"payload":{VALID_MESSAGE}}}': "usable",
    make_insert_message('"\\u006fp":"c","ts_ms":"5"'): "usable",
    make_insert_message(
        '"payload":7,"before":"","source":[{}],"op":"c","ts_ms":5'
    ): "usable",
    make_insert_message('"op":"c","ts_ms":5,"before":7,"x":1,"x":2'): "usable",
    make_insert_message(
        note=json.dumps('a: 1.5 \\"' * 9000), total_amount="1.5"
    ): "usable",
    '{"payload":{"source":3,"op":"d","ts_ms":5,"before":{"id":"-3"}}}': "usable",
}

VALUE_PARSING_CASES = [
    (make_insert_message(total_amount='"12.999"'), "total_amount", Decimal("12.99")),
    (make_insert_message(total_amount='"-0.019"'), "total_amount", Decimal("-0.01")),
    (make_insert_message(total_amount="7"), "total_amount", Decimal("7.00")),
    (
        make_insert_message(total_amount="12345678.9"),
        "total_amount",
        Decimal("12345678.90"),
    ),
    (
        make_insert_message(total_amount="19.999999999999999999"),
        "total_amount",
        Decimal("19.99"),
    ),
    (
        make_insert_message(total_amount='"9999999999.999"'),
        "total_amount",
        Decimal("9999999999.99"),
    ),
    (make_insert_message(total_amount='"10000000000"'), "total_amount", 0),
    (make_insert_message(total_amount="1e3"), "total_amount", 0),
    (
        make_insert_message(**{"total\\u005famount": "12345678.90"}),
        "total_amount",
        Decimal("12345678.90"),
    ),
    (make_insert_message(**{"\\u0074otal_amount": "1e2"}), "total_amount", 0),
    (make_insert_message(total_amount='"12,50"'), "total_amount", 0),
    (make_insert_message(total_amount='"+1"'), "total_amount", 0),
    (make_insert_message(customer_id='"009"'), "customer_id", 9),
    (make_insert_message(customer_id="9223372036854775807"), "customer_id", 2**63 - 1),
    (make_insert_message(customer_id="true"), "customer_id", 0),
    (make_insert_message(audit='{"status":"paid"}'), "status", ""),
    (
        make_insert_message(status=json.dumps(' Pa"id\U0001f381')),
        "status",
        ' Pa"id\U0001f381',
    ),
    (
        make_insert_message(
            status=json.dumps('"total_amount": 1.5'), total_amount="2.5"
        ),
        "status",
        '"total_amount": 1.5',
    ),
    (
        make_insert_message(created_at='"2024-02-01T10:00:00.999999Z"'),
        "created_at",
        timestamp_at("10:00:00.999"),
    ),
    (
        make_insert_message(created_at='"2024-02-01T06:30:00.5-03:30"'),
        "created_at",
        timestamp_at("10:00:00.500"),
    ),
    (
        make_insert_message(created_at='"1969-12-31T23:59:59.9999Z"'),
        "created_at",
        EPOCH - MILLISECOND,
    ),
    (
        make_insert_message(created_at='"2024-03-10T02:30:00Z"'),
        "created_at",
        timestamp_at("02:30", "2024-03-10"),
    ),
    ('{"op":"d","ts_ms":5,"before":{"id":1,"created_at":"soon"}}', "created_at", EPOCH),
    (make_insert_message('"op":"c","ts_ms":5,"source":{"lsn":3}'), "_version", 3),
    (make_insert_message('"op":"c","ts_ms":5,"source":{"lsn":0}'), "_version", 5),
    (make_insert_message('"op":"c","source":{"lsn":3}'), "event_time", EPOCH),
    (make_insert_message('"op":"c","ts_ms":9223372036854775807'), "event_time", EPOCH),
    (
        make_insert_message('"op":"c","ts_ms":1710037800000'),
        "event_time",
        timestamp_at("02:30", "2024-03-10"),
    ),
]


def decode_test_messages(spark, messages):
    rows = [
        (ORDERS.topic, 0, offset, None, text, EPOCH)
        for offset, text in enumerate(messages)
    ]
    return decode_messages(spark.createDataFrame(rows, to_ddl(LOG_COLUMNS)), SOURCES)


@pytest.fixture(scope="module")
def verdicts(spark):
    return dict(
        to_tuples(
            decode_test_messages(spark, EXPECTED_REJECT_REASONS).select(
                "message", "verdict"
            )
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    decoded_df = decode_test_messages(
        spark, [message for message, _, _ in VALUE_PARSING_CASES]
    )
    return {
        row.message: row
        for row in extract_source_rows(decoded_df, ORDERS, ["message"]).collect()
    }


@pytest.mark.parametrize(
    ("message", "verdict"),
    EXPECTED_REJECT_REASONS.items(),
    ids=range(len(EXPECTED_REJECT_REASONS)),
)
def test_classifies_message(verdicts, message, verdict):
    assert verdicts[message] == verdict


@pytest.mark.parametrize(("message", "column", "value"), VALUE_PARSING_CASES)
def test_parses_column_value(rows, message, column, value):
    assert rows[message][column] == value


def test_fuzzed_message_parsing_matches_python_json(spark):
    rng = Random(13)
    seed_messages = [
        make_envelope("u", order(1, audit={"tags": [1.5, None]}), 7),
        make_insert_message(amount="12.50"),
    ]
    fuzz_tokens = [
        *'{}[]",:\\ .-0e',
        "",
        "null",
        "[" * 40,
        '"op":"x",',
        '"payload":[],',
        '"after":3,',
    ]
    messages = []
    for _ in range(20_000):
        text = rng.choice(seed_messages)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(fuzz_tokens)
                + text[start + rng.choice((0, 0, 1, 9)) :]
            )
        messages.append(text)

    def get_expected_flags(text):
        try:
            document = json.loads(text)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return False, False, False
        envelope = (
            document["payload"]
            if isinstance(document.get("payload"), dict)
            else document
        )
        return (
            True,
            envelope.get("op") is not None,
            isinstance(envelope.get("after"), dict),
        )

    def has_duplicate_keys(text):
        return text.count('"payload"') > 1 or text.count('"after"') > 1

    # Skip messages with duplicate keys, whose handling the JSON spec leaves undefined.
    decoded_df = decode_test_messages(
        spark, [text for text in messages if not has_duplicate_keys(text)]
    )
    actual = to_tuples(
        decoded_df.selectExpr("message", "is_json", "op IS NOT NULL", "has_after")
    )
    assert [row for row in actual if row[1:] != get_expected_flags(row[0])] == []
    assert 0.2 < sum(row[1] for row in actual) / len(actual) < 0.8


def test_deduplication_keeps_first_valid_message_in_log_order(spark, folder):
    log_positions = {
        "dead": (0, 1),
        "first": (1, 5),
        "same offset": (2, 5),
        "later": (0, 6),
    }
    rows = []
    for status, position in log_positions.items():
        row = order(1, status, created_at=None if status == "dead" else EPOCH)
        rows.append((ORDERS.topic, *position, None, make_envelope("u", row, 9), EPOCH))
    folder.add("change_log", rows * 2)
    accepted_df = decode_accepted_changes(read_log(spark, str(folder)), [ORDERS])
    assert to_tuples(extract_source_rows(accepted_df, ORDERS).select("status")) == [
        ("first",)
    ]


def test_applies_validation_rules_per_source_table(spark, folder):
    event = {"id": 1, "change_qty": -2, "created_at": EPOCH}
    folder.log(
        INVENTORY, [make_envelope(op, event, lsn) for lsn, op in enumerate("ucrd", 1)]
    )
    folder.log(
        PRODUCTS,
        [make_envelope("u", {"id": 1, "created_at": "soon", "updated_at": EPOCH}, 2)],
    )
    accepted_df = decode_accepted_changes(read_log(spark, str(folder)), SOURCES)
    assert set(to_tuples(accepted_df.select("topic", "op"))) == {
        (INVENTORY.topic, "c"),
        (PRODUCTS.topic, "u"),
    }


def test_converts_kafka_records_to_change_log_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b'{"id":1}', "é".encode(), "t", 3, 9, datetime(2024, 2, 1, 10, tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    log_df = from_kafka_records(kafka_df)
    assert dict(log_df.dtypes) == LOG_COLUMNS
    assert to_tuples(log_df) == [("t", 3, 9, '{"id":1}', "é", timestamp_at("10:00"))]


def test_kafka_options_limit_offsets_per_trigger(spark):
    with configured(spark, {MAX_BATCH_MESSAGES.key: 500}):
        assert kafka_options(spark, "broker", SOURCES)["maxOffsetsPerTrigger"] == "500"
