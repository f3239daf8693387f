"""Parse, validate and deduplicate change data capture (CDC) messages.

A message is a JSON envelope, either at the top level or wrapped in a ``payload`` field::

    {"before": ROW, "after": ROW, "op": "u", "ts_ms": 1706788800000,
     "source": {"lsn": 5, "table": "orders", "txId": 9}}

Every message is classified in the ``verdict`` column. It is a *dead letter* if it cannot be
ingested, *skipped* if its source does not ingest that operation, and otherwise *usable*. Delivery
is at least once, so only the first usable copy of a change in log order is *accepted*.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.logic import any_of
from tillwake.functions.times import from_epoch_millis
from tillwake.functions.wire import DEFAULTS, parse_value
from tillwake.model import ColumnType, SourceTable, to_ddl
from tillwake.operators.frames import first_per_group
from tillwake.sources.change_log import LOG_SORT_KEY, LOG_POSITION_KEY

USABLE = "usable"
SKIPPED = "skipped"

_ENVELOPE_FIELDS = ("op", "ts_ms", "source", "before", "after")

# Spark's JSON parser ignores trailing content after the first value. To detect it, a message is
# parsed as the first of two array elements and is valid only if this sentinel directly follows it.
_END_SENTINEL = "end of message"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Matches a JSON number with a fraction or an exponent.
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][-+]?\d+)?|[eE][-+]?\d+)"

# Capture the text from the previous match up to the next float field value, then the float itself.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":]++|{_JSON_STRING_PATTERN}|:(?!\s*{_FLOAT_PATTERN}))*+:\s*)({_FLOAT_PATTERN})'

# Matches a Unicode escape for a character that can appear in a column name.
_ESCAPED_NAME_PATTERN = r"\\u00[3-7]"


def parse_messages(
    messages: DataFrame,
    sources: Sequence[SourceTable] = (),
    *,
    all_fields: bool = False,
) -> DataFrame:
    """Add typed envelope metadata and the row image to each message. Supports streaming input.

    The added columns are ``is_json`` (the message is exactly one JSON object), ``op``, ``id``,
    ``has_before``, ``has_after``, ``ts_ms``, ``lsn``, ``tx_id``, ``_version``, ``is_deleted``
    and ``image`` (the before image for deletes, otherwise the after image). The image holds the
    fields declared by ``sources`` as strings or, with ``all_fields``, a map of all fields present.

    The version is the source LSN, falling back to the capture timestamp. The two are not
    comparable, so a change without an LSN can take precedence over later changes.
    """
    fields = _collect_fields(sources)
    decimal_fields = [name for name, dtype in fields if dtype is ColumnType.MONEY]
    schema = _envelope_schema(
        None if all_fields else {"id", *[name for name, _ in fields]}
    )
    wrapped_json = F.concat(
        F.lit('{"items":['),
        _quote_numbers(F.col("message"), decimal_fields),
        F.lit(f',{{"op":"{_END_SENTINEL}"}}]}}'),
    )
    parsed = messages.withColumn(
        "_frame",
        _evaluate_once(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
    )

    items = F.col("_frame.items")
    root = F.get(items, 0)
    is_complete = (
        root.isNotNull()
        & (F.size(items) == 2)
        & F.get(items, 1).op.eqNullSafe(_END_SENTINEL)
    )
    # Both syntax errors and type mismatches set the corrupt record column; reparse to tell which.
    is_well_formed = F.from_json(
        "_frame.flaw", "flaw string", _STRICT_JSON_OPTIONS
    ).flaw.isNull()
    is_valid = F.col("_frame.flaw").isNull() | is_well_formed
    root_envelope = F.struct(*[root[name].alias(name) for name in _ENVELOPE_FIELDS])
    unwrapped = parsed.withColumn(
        "_envelope",
        F.when(is_complete & is_valid, F.coalesce(root.payload, root_envelope)),
    )

    envelope = F.col("_envelope")
    is_delete = envelope.op.eqNullSafe("d")
    flattened = unwrapped.select(
        *messages.columns,
        envelope.isNotNull().alias("is_json"),
        envelope.op.alias("op"),
        envelope.before.isNotNull().alias("has_before"),
        envelope.after.isNotNull().alias("has_after"),
        parse_value(envelope.ts_ms, ColumnType.BIGINT).alias("ts_ms"),
        parse_value(envelope.source.lsn, ColumnType.BIGINT).alias("lsn"),
        parse_value(envelope.source.txId, ColumnType.BIGINT).alias("tx_id"),
        is_delete.cast("int").alias("is_deleted"),
        F.when(is_delete, envelope.before).otherwise(envelope.after).alias("image"),
    )
    lsn, ts_ms = F.col("lsn"), F.col("ts_ms")
    return flattened.withColumns(
        {
            "id": parse_value(F.col("image")["id"], ColumnType.BIGINT),
            "_version": F.when(lsn > 0, lsn).when(ts_ms > 0, ts_ms),
        }
    )


def has_op() -> Column:
    """Return whether a parsed message has a non-empty ``op``."""
    return F.coalesce(F.col("op") != "", F.lit(False))


def decode_messages(
    messages: DataFrame, sources: Sequence[SourceTable], *, all_fields: bool = False
) -> DataFrame:
    """Parse the messages of ``sources``, cast their fields and add a ``verdict`` column.

    All topics are decoded in one pass; ``extract_source_rows`` then selects a table's columns.
    For dead letters, the verdict is the failure reason. Supports streaming input.
    """
    fields = _collect_fields(sources)
    image = F.col("image")
    typed = parse_messages(messages, sources, all_fields=all_fields).withColumns(
        {
            field_column_name(name, dtype): parse_value(image[name], dtype)
            for name, dtype in fields
        }
    )

    topic = F.col("topic")
    is_supported_op = any_of(
        topic.isin([s.topic for s in sources if s.ops == ops]) & F.col("op").isin(*ops)
        for ops in sorted({source.ops for source in sources})
    )
    has_null_timestamp = any_of(
        topic.isin([s.topic for s in sources if s.columns.get(name) is ColumnType.TIME])
        & F.isnull(field_column_name(name, ColumnType.TIME))
        for name, dtype in fields
        if dtype is ColumnType.TIME
    )
    verdict = (
        F.when(~F.col("is_json"), "bad_json")
        .when(~has_op(), "missing_op")
        .when(~is_supported_op, SKIPPED)
        .when(F.col("id").isNull(), "missing_key")
        .when(F.col("_version").isNull(), "missing_version")
        .when((F.col("is_deleted") == 0) & has_null_timestamp, "bad_timestamp")
        .otherwise(USABLE)
    )
    return typed.withColumn("verdict", _evaluate_once(verdict))


def field_column_name(name: str, dtype: ColumnType) -> str:
    """Return the name of the decoded column that holds field ``name`` parsed as ``dtype``."""
    return f"{dtype.name.lower()}_{name}"


def is_usable() -> Column:
    """Return whether a decoded message holds a valid change, which may still be a duplicate."""
    return F.col("verdict") == USABLE


def is_dead() -> Column:
    """Return whether a decoded message is a dead letter (it failed parsing or validation)."""
    return ~F.col("verdict").isin(USABLE, SKIPPED)


def change_version(sources: Sequence[SourceTable]) -> Column:
    """Return the version used for deduplication: ``_version``, or 0 for insert-only sources."""
    insert_only_topics = [source.topic for source in sources if source.insert_only]
    return F.when(F.col("topic").isin(insert_only_topics), 0).otherwise(
        F.col("_version")
    )


def deduplicate_messages(
    decoded: DataFrame, sources: Sequence[SourceTable]
) -> DataFrame:
    """Keep each change's first usable message in log order; deduplicate others by log position."""
    usable = is_usable()
    dedup_key = [
        F.when(usable, F.col("id")).otherwise(F.col("log_offset")),
        F.when(usable, change_version(sources)).otherwise(F.col("partition_no")),
        "topic",
        "verdict",
    ]
    return first_per_group(decoded, dedup_key, LOG_SORT_KEY)


def decode_accepted_changes(
    messages: DataFrame, sources: Sequence[SourceTable]
) -> DataFrame:
    """Decode messages, dropping dead letters, skipped operations and duplicates."""
    return deduplicate_messages(
        decode_messages(messages, sources).filter(is_usable()), sources
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the raw dead-letter messages with their log position and failure reason."""
    reason = F.col("verdict").alias("reason")
    return decoded.filter(is_dead()).select(
        *LOG_POSITION_KEY, "appended_at", reason, "message"
    )


def extract_source_rows(
    decoded: DataFrame, source: SourceTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Project a source's usable messages onto its table schema, plus the columns in ``keep``.

    Missing or unparseable fields get their type's default. Columns added to the source schema
    later stay null, so that an absent field can be distinguished from an empty one.
    """
    changes = decoded.filter(is_usable() & (F.col("topic") == source.topic))
    return changes.withColumn(
        "event_time", from_epoch_millis(F.col("ts_ms"))
    ).selectExpr(
        f"id AS {source.key}",
        *[
            f"coalesce({field_column_name(name, dtype)}, {DEFAULTS[dtype]}) AS {name}"
            for name, dtype in source.columns.items()
        ],
        "_version",
        "is_deleted",
        "op",
        f"coalesce(event_time, {DEFAULTS[ColumnType.TIME]}) AS event_time",
        *keep,
        *[
            f"{field_column_name(name, ColumnType.TEXT)} AS {name}"
            for name in source.later_columns
        ],
    )


def _quote_numbers(message: Column, fields: Sequence[str]) -> Column:
    """Quote float literals if any of ``fields`` may hold one, to avoid parsing it as a double."""
    if not fields:
        return message
    # Few messages need the regex replacement, and these checks are many times cheaper.
    has_unquoted_number = any_of(
        message.contains(f'"{name}"') & message.rlike(rf'"{name}"\s*:\s*-?\d')
        for name in fields
    )
    may_have_escaped_name = message.contains(r"\u00") & message.rlike(
        _ESCAPED_NAME_PATTERN
    )
    quoted = F.regexp_replace(message, _NEXT_FLOAT_PATTERN, '$1"$2"')
    return F.when(has_unquoted_number | may_have_escaped_name, quoted).otherwise(
        message
    )


def _collect_fields(sources: Sequence[SourceTable]) -> list[tuple[str, ColumnType]]:
    declared = {field for source in sources for field in source.columns.items()}
    return sorted(
        declared
        | {(name, ColumnType.TEXT) for s in sources for name in s.later_columns}
    )


def _envelope_schema(fields: Collection[str] | None) -> str:
    """Build the envelope DDL with string values, so a type mismatch cannot affect other fields."""
    if fields is None:
        row_type = "map<string,string>"
    else:
        row_type = f"struct<{to_ddl(dict.fromkeys(sorted(fields), ColumnType.TEXT))}>"
    types = ("string", "string", "struct<lsn string, txId string>", row_type, row_type)
    envelope = to_ddl(dict(zip(_ENVELOPE_FIELDS, types, strict=True)))
    return f"items array<struct<payload struct<{envelope}>, {envelope}>>, flaw string"


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))
