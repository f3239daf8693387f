"""Per-product demand forecast for the coming week."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.functions.times import to_calendar_date
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop
from tillwake.shop.defaults import FORECAST_START_DATE
from tillwake.shop.schema import INVENTORY

# Candidate decay factors: a week's weight relative to the next. 1 gives the unweighted mean.
WEEKLY_DECAYS = (1.0, 0.95, 0.9, 0.8)

# Number of most recent training weeks used for walk-forward validation of the decay factors.
VALIDATION_WEEKS = 3

_WEEKDAYS = range(7)


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START_DATE,
    weeks: int = 9
) -> DataFrame:
    """Return forecast and actual units per product for the seven days from ``start``.

    A product's weekly level is an exponentially weighted mean of the preceding ``weeks``, using the
    decay factor with the lowest validation error. Most products have too few sales to estimate
    their own day-of-week seasonality, so the level is allocated using shop-wide weekday shares.
    Products with no sales in the training period get no forecast.
    """
    day_offset = F.datediff(to_calendar_date("created_at"), F.lit(start))
    units = -F.col("change_qty").cast("bigint")
    is_sale = (F.col("reason") == "sale") & (F.col("change_qty") < 0)
    sales = (
        open_shop(spark, data_dir)
        .changes(INVENTORY, datetime.combine(start, time()) - timedelta(weeks=weeks))
        .filter(is_sale & (day_offset < len(_WEEKDAYS)))
        .select("product_id", day_offset.alias("day"), units.alias("units"))
        .dropna()
    )
    product_sales = truncate_lineage(_aggregate_product_sales(sales, weeks))

    weekday_totals, errors = product_sales.agg(
        F.array(*[total(F.col("past")[n]) for n in _WEEKDAYS]),
        F.array(*[total(_validation_error(decay, weeks)) for decay in WEEKLY_DECAYS]),
    ).first()
    level = _weighted_weekly_mean(
        WEEKLY_DECAYS[errors.index(min(errors))], range(weeks)
    )
    weekday_shares = F.lit(
        [units / max(sum(weekday_totals), 1) for units in weekday_totals]
    )
    daily_actuals = product_sales.select(
        "*", F.posexplode("actual").alias("ahead", "actual_units")
    )
    return daily_actuals.select(
        "product_id",
        F.date_add(F.lit(start), F.col("ahead")).alias("day"),
        "actual_units",
        (level * weekday_shares[F.col("ahead")]).alias("forecast_units"),
    )


def _weighted_weekly_mean(decay: float, lags: range) -> Column:
    """Return the exponentially weighted mean of ``weekly`` units at ``lags`` (0 is the latest)."""
    weighted_sum = sum(F.col("weekly")[lag] * decay**lag for lag in lags)
    return weighted_sum / sum(decay**lag for lag in lags)


def _validation_error(decay: float, weeks: int) -> Column:
    lags = range(min(VALIDATION_WEEKS, weeks - 1))
    errors = [
        F.col("weekly")[lag] - _weighted_weekly_mean(decay, range(lag + 1, weeks))
        for lag in lags
    ]
    return sum((error * error for error in errors), F.lit(0.0))


def _aggregate_product_sales(sales: DataFrame, weeks: int) -> DataFrame:
    """Sum each product's units by week (``weekly``, newest first) and weekday (``past``, ``actual``).

    ``day`` is the offset from the forecast start date, so historical sales have negative values.
    """

    def sum_units_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("units")))

    day_offset = F.col("day")
    product_sales = sales.groupBy("product_id").agg(
        F.array(
            *[
                sum_units_where(F.floor(day_offset / 7) == -1 - lag)
                for lag in range(weeks)
            ]
        ).alias("weekly"),
        F.array(
            *[
                sum_units_where((day_offset < 0) & (F.pmod(day_offset, F.lit(7)) == n))
                for n in _WEEKDAYS
            ]
        ).alias("past"),
        F.array(*[sum_units_where(day_offset == n) for n in _WEEKDAYS]).alias("actual"),
    )
    return product_sales.filter(F.array_max("weekly") > 0)
