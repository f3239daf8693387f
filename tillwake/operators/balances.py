"""Running balances floored at zero."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillwake.operators.running import SkewAwareWindow, min_before, sum_before


def compute_floored_balances(
    movements: DataFrame, skew_window: SkewAwareWindow, delta_col: str
) -> DataFrame:
    """Add ``previous_balance``, ``balance`` and ``shortfall``, the amount clipped at zero.

    No sequential pass is needed: the cumulative shortfall is how far the minimum of the unfloored
    running sum falls below zero. Each slice of a hot key carries forward only its sum and minimum.
    """

    def scan_within_slice(df: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_running_sum_and_min(df, window, delta_col, delta_col, "_own")

    def scan_across_slices(slices_df: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_running_sum_and_min(slices_df, window, "_net", "_dip", "_carried")

    slice_aggs = {
        "_net": F.sum(delta_col),
        "_dip": F.min(F.col("_own_sum") + F.col(delta_col)),
    }
    running_df = skew_window.in_slices(
        movements, scan_within_slice, slice_aggs, scan_across_slices
    )
    carried_sum = F.coalesce("_carried_sum", F.lit(0))
    min_prefix_sum = F.least("_carried_low", carried_sum + F.col("_own_low"), F.lit(0))
    previous_balance = carried_sum + F.col("_own_sum") - min_prefix_sum
    unfloored_balance = previous_balance + F.col(delta_col)
    return running_df.select(
        *movements.columns,
        previous_balance.alias("previous_balance"),
        F.greatest(unfloored_balance, F.lit(0)).alias("balance"),
        F.greatest(-unfloored_balance, F.lit(0)).alias("shortfall"),
    )


def _with_running_sum_and_min(
    df: DataFrame, window: WindowSpec, net_col: str, min_col: str, prefix: str
) -> DataFrame:
    """Add the running sum and its minimum over the preceding rows.

    ``net_col`` is a row's net change, and ``min_col`` is the minimum partial sum within that row.
    """
    running_sum = sum_before(F.col(net_col))
    running_min = min_before(F.col(f"{prefix}_sum") + F.col(min_col))
    summed_df = df.withColumn(
        f"{prefix}_sum", running_sum.along(running_sum.value, window)
    )
    return summed_df.withColumn(
        f"{prefix}_low", running_min.along(running_min.value, window)
    )
