"""Exact totals and ratios for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_MONEY_TYPE = "decimal(18,2)"

# Partial sums use maximum precision so that batch boundaries cannot cause an overflow.
ACCUMULATOR_MONEY_TYPE = "decimal(38,2)"


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_money(value: Column) -> Column:
    """Cast an amount to ``REPORT_MONEY_TYPE``, returning null on overflow."""
    return value.try_cast(REPORT_MONEY_TYPE)


def sum_money(value: Column | str) -> Column:
    """Sum an amount column and cast the result to ``REPORT_MONEY_TYPE``."""
    return to_money(total(value))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, or null if ``denominator`` is 0.

    Rounds half-even to two places. Uses decimal division because doubles cannot detect exact ties.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(18,0)") * 100, denominator.cast("decimal(15,0)")
    )
    return F.bround(ratio, 2).cast("double")
