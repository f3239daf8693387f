"""Customer value tiers derived from k-means clustering rather than fixed thresholds."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money
from tillwake.operators.clustering import fit_k_means, nearest_centroid
from tillwake.operators.quantiles import overall_quantiles
from tillwake.plans.reports.customers import settled_totals_per_customer
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop

# On a log scale, about 4,000 bins of this width cover every amount that a report can hold.
_BIN_WIDTH = 0.01


def customer_value_tiers(
    spark: SparkSession, data_dir: str, *, tiers: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Assign each paying customer a lifetime value tier and that tier's typical value.

    Values span orders of magnitude, so they are clustered on a log scale. Centroids are
    initialized at the medians of equal-sized groups, which makes the result deterministic.
    """
    customer_totals = settled_totals_per_customer(open_shop(spark, data_dir))
    lifetime_values = customer_totals.select(
        "customer_id", to_money(F.col("spent")).alias("lifetime_value")
    )
    customers = truncate_lineage(lifetime_values.filter(F.col("lifetime_value") > 0))
    log_value = F.log("lifetime_value")

    probabilities = [Fraction(2 * n + 1, 2 * tiers) for n in range(tiers)]
    initial_centroids = overall_quantiles(
        customers, log_value, probabilities, _BIN_WIDTH
    ) or [0.0]
    clusters = fit_k_means(customers, log_value, initial_centroids, max_iterations)

    tier_values = F.lit([math.exp(mean) for mean in clusters.means])
    tiered = customers.withColumn(
        "tier", nearest_centroid(log_value, clusters.assigned_by)
    )
    return tiered.withColumn("tier_value", F.element_at(tier_values, F.col("tier")))
