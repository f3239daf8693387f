"""Arithmetic on ``timestamp_ntz`` columns that hold UTC.

Spark's ``date_trunc`` and epoch functions depend on the session time zone. These helpers use
interval arithmetic instead, so results are the same in any session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Epoch milliseconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat(sep=' ')}'")


def truncate_time(unit: str, time_col: str) -> Column:
    """Truncate ``time_col`` to the ``minute`` or ``hour``."""
    origin = timestamp_lit(datetime.min)
    return origin + (F.col(time_col) - origin).cast(f"interval {unit}")


def to_calendar_date(time_col: str) -> Column:
    """Cast ``time_col`` to a date."""
    return F.col(time_col).cast("date")


def to_year_month(time_col: str) -> Column:
    """Convert ``time_col`` to a ``yyyyMM`` integer such as 202402."""
    return F.year(time_col) * 100 + F.month(time_col)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)") * 1000).cast("bigint")


def to_epoch_millis(time_col: str) -> Column:
    """Convert a timestamp or date column to epoch milliseconds, rounded down."""
    return millis_between(timestamp_lit(EPOCH), F.col(time_col).cast("timestamp_ntz"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    timestamp = timestamp_lit(EPOCH) + F.expr("INTERVAL '0.001' SECOND") * millis
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp)


def truncate_to_millis(time_col: str) -> Column:
    """Truncate ``time_col`` to millisecond precision."""
    return from_epoch_millis(to_epoch_millis(time_col))


def is_at_or_after(time_col: str, start: datetime | None) -> Column:
    """Check whether ``time_col`` is at or after ``start``. Always true if ``start`` is None."""
    return F.lit(True) if start is None else F.col(time_col) >= timestamp_lit(start)


def start_of_day(value: datetime) -> datetime:
    """Truncate ``value`` to midnight UTC."""
    return as_utc(value).replace(hour=0, minute=0, second=0, microsecond=0)


def is_same_day(time_col: str, value: datetime) -> Column:
    """Check whether ``time_col`` falls on the same UTC day as ``value``."""
    return is_at_or_after(time_col, start_of_day(value)) & ~is_at_or_after(
        time_col, start_of_day(value) + timedelta(days=1)
    )
