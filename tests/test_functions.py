from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import timestamp_at
from tests.support import to_tuples
from tillwake.functions import numbers, times
from tillwake.plans.monitoring.storage import format_size


def evaluate(spark, *columns):
    return spark.range(1).select(F.array(*columns)).first()[0]


def test_percent_rounds_exact_ties_to_even(spark):
    cases = {
        (1, 32): 3.12,
        (3, 32): 9.38,
        (107, 4000): 2.68,
        (2, 3): 66.67,
        (0, 0): None,
    }
    cases[10**11 + 1, 32 * 10**11] = 3.13
    actual = evaluate(
        spark,
        *[
            numbers.percent(F.lit(numerator), F.lit(denominator))
            for numerator, denominator in cases
        ]
    )
    assert actual == list(cases.values())


def test_to_money_returns_null_on_overflow(spark):
    max_amount = Decimal("9999999999999999.99")
    amounts = [numbers.to_money(F.lit(value)) for value in (max_amount, max_amount + 1)]
    assert evaluate(spark, *amounts) == [max_amount, None]


def test_truncation_ignores_session_timezone_and_floors_before_epoch(spark):
    new_york_dst_start = "2024-03-10"
    pre_epoch_day = "1969-12-31"
    for day in (new_york_dst_start, pre_epoch_day):
        df = spark.range(1).select(
            times.timestamp_lit(timestamp_at("02:30:59.999999", day)).alias("t")
        )
        truncated_df = df.select(
            times.truncate_time("hour", "t"),
            times.truncate_time("minute", "t"),
            times.truncate_to_millis("t"),
        )
        assert to_tuples(truncated_df) == [
            (
                timestamp_at("02:00", day),
                timestamp_at("02:30", day),
                timestamp_at("02:30:59.999", day),
            )
        ]


def test_start_of_day_uses_utc_date_for_aware_datetime():
    local_time = datetime(2024, 2, 2, 3, tzinfo=timezone(timedelta(hours=7)))
    assert times.start_of_day(local_time) == timestamp_at("00:00")


def test_format_size_uses_binary_units(spark):
    cases = {0: "0.00 B", 1023: "1023.00 B", 1536: "1.50 KiB", 2**20: "1.00 MiB"}
    cases[2**50] = "1024.00 TiB"
    assert evaluate(spark, *[format_size(F.lit(size)) for size in cases]) == list(
        cases.values()
    )
