"""Strict parsers for serialized values in CDC messages.

Spark's built-in casts accept padding, exponents and partial dates. These parsers accept only
well-formed connector output and return null for everything else; they never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwake.functions.times import EPOCH, timestamp_lit
from tillwake.model import ColumnType

# Default SQL literal for missing or unparseable values of each column type.
DEFAULTS = {
    ColumnType.BIGINT: "0L",
    ColumnType.INT: "0",
    ColumnType.MONEY: "0.00",
    ColumnType.TEXT: "''",
    ColumnType.TIME: "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
}

_INTEGER_PATTERN = r"^-?\d+\z"

# The capture group keeps at most two decimal places, truncating rather than rounding.
_MONEY_PATTERN = r"^(-?\d++(?:\.\d{0,2})?)\d*\z"

# An ISO-8601 timestamp: date, time, up to six fractional digits and a zone offset.
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_value(text: Column, column_type: ColumnType) -> Column:
    """Parse ``text`` as ``column_type``, returning null if missing, malformed or out of range.

    Timestamps are converted to UTC and truncated to milliseconds.
    """
    match column_type:
        case ColumnType.BIGINT | ColumnType.INT:
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(column_type))
        case ColumnType.MONEY:
            return F.regexp_extract(text, _MONEY_PATTERN, 1).try_cast(column_type)
        case ColumnType.TIME:
            millis = F.unix_millis(
                F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
            )
            return timestamp_lit(EPOCH) + F.expr("INTERVAL '0.001' SECOND") * millis
        case ColumnType.TEXT:
            return text
