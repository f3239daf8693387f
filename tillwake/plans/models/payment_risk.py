"""Payment failure risk model based on payment method, amount and customer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import total
from tillwake.functions.times import is_at_or_after
from tillwake.model import ColumnType
from tillwake.operators.skew import salted_lookup_join
from tillwake.plans.reports.payments import with_customer_id
from tillwake.session import truncate_lineage
from tillwake.shop.data import open_shop
from tillwake.shop.defaults import PAYMENT_TRAINING_CUTOFF
from tillwake.shop.schema import PAYMENTS, has_status
from tillwake.sources.warehouse import Table, Warehouse, replace

COEFFICIENTS = Table(
    "risk_coefficients", {"intercept": "double", "weights": "array<double>"}
)
CUSTOMER_EFFECTS = Table(
    "risk_by_customer", {"customer_id": ColumnType.BIGINT, "effect": "double"}
)

# Candidate standard deviations of the per-customer effect, in log odds of failure. 0 gives the
# plain regression. Candidates are validated on the last days of the training period.
CUSTOMER_EFFECT_STDDEVS = (0.0, 0.25, 0.5, 1.0, 2.0)
VALIDATION_PERIOD = timedelta(days=14)

# Keeps probabilities strictly between 0 and 1, even if all training payments have the same label.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on method and amount, plus a random effect for each known customer.

    A customer's effect is estimated from their residuals (observed minus expected failures), with
    more shrinkage towards zero for customers with fewer payments. Effects are kept in a DataFrame
    so that they scale to any number of customers.
    """

    intercept: float
    weights: list[float]
    customer_effects: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame, is_validation: Column) -> RiskModel:
        """Fit the model on payments with ``method``, ``amount``, ``customer_id`` and ``failed``.

        The shrinkage is chosen to minimize validation log loss, using customer effects estimated
        from the non-validation payments.
        """
        intercept, weights = _fit_regression(payments)
        payments = payments.withColumn("log_odds", _log_odds(intercept, weights))
        validation_set = salted_lookup_join(
            payments.filter(is_validation),
            _aggregate_customer_residuals(payments.filter(~is_validation)),
            ["customer_id"],
            spread_by=["payment_id"],
        )
        losses = validation_set.agg(
            *[total(_log_loss(stddev)) for stddev in CUSTOMER_EFFECT_STDDEVS]
        ).first()
        _, best_stddev = min(zip(losses, CUSTOMER_EFFECT_STDDEVS, strict=True))
        effects = _aggregate_customer_residuals(payments).select(
            "customer_id", _customer_effect(best_stddev).alias("effect")
        )
        return cls(intercept, weights, effects)

    @classmethod
    def load(cls, warehouse: Warehouse) -> RiskModel:
        """Load the most recently saved model from ``warehouse``."""
        intercept, weights = warehouse.read(COEFFICIENTS).first()
        return cls(intercept, weights, warehouse.read(CUSTOMER_EFFECTS))

    def save(self, warehouse: Warehouse) -> Warehouse:
        """Replace the stored model in one commit."""
        coefficients = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            F.lit(self.weights).alias("weights"),
        )
        return warehouse.commit(
            [
                replace(COEFFICIENTS, coefficients),
                replace(CUSTOMER_EFFECTS, self.customer_effects),
            ]
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``failure_probability``. Missing features contribute nothing to the log odds."""
        with_effects = salted_lookup_join(
            payments, self.customer_effects, ["customer_id"], spread_by=["payment_id"]
        )
        log_odds = _log_odds(self.intercept, self.weights) + F.coalesce(
            "effect", F.lit(0.0)
        )
        return with_effects.select(
            *payments.columns, _sigmoid(log_odds).alias("failure_probability")
        )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = PAYMENT_TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on completed payments before ``train_until``, save the model and score the rest.

    The output includes the true label so that model accuracy can be monitored.
    """
    shop = open_shop(spark, data_dir)
    completed = shop.last_known(PAYMENTS).filter(has_status("success", "failed"))
    failed = has_status("failed").cast("int").alias("failed")
    payments = truncate_lineage(
        with_customer_id(shop, completed, how="left").select(
            "payment_id", "customer_id", "method", "amount", "created_at", failed
        )
    )
    is_holdout = is_at_or_after("created_at", train_until)
    warehouse = Warehouse.for_output(spark, out_dir, "payment_failure_model")
    is_validation = is_at_or_after("created_at", train_until - VALIDATION_PERIOD)
    updated_warehouse = RiskModel.fit(payments.filter(~is_holdout), is_validation).save(
        warehouse
    )
    scored = RiskModel.load(updated_warehouse).score(payments.filter(is_holdout))
    return scored.select("payment_id", "failed", "failure_probability")


def _aggregate_customer_residuals(payments: DataFrame) -> DataFrame:
    """Sum the residuals (``excess``) and Bernoulli variances (``evidence``) per customer."""
    expected = _sigmoid(F.col("log_odds"))
    by_customer = payments.dropna(subset="customer_id").groupBy("customer_id")
    return by_customer.agg(
        F.sum(F.col("failed") - expected).alias("excess"),
        F.sum(expected * (1 - expected)).alias("evidence"),
    )


def _customer_effect(stddev: float) -> Column:
    return F.col("excess") * stddev**2 / (F.col("evidence") * stddev**2 + 1)


def _log_loss(stddev: float) -> Column:
    probability = _sigmoid(
        F.col("log_odds") + F.coalesce(_customer_effect(stddev), F.lit(0.0))
    )
    return -F.log(F.when(F.col("failed") == 1, probability).otherwise(1 - probability))


def _feature_columns() -> list[Column]:
    method_indicators = [
        F.col("method").eqNullSafe(name).cast("double") for name in ("card", "ewallet")
    ]
    return [*method_indicators, F.log1p(F.greatest("amount", F.lit(0)))]


def _fit_regression(payments: DataFrame) -> tuple[float, list[float]]:
    if payments.isEmpty():
        return 0.0, [0.0] * len(_feature_columns())
    training_set = payments.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"), "failed"
    )
    model = LogisticRegression(labelCol="failed", family="binomial").fit(training_set)
    return model.intercept, model.coefficients.toArray().tolist()


def _log_odds(intercept: float, weights: list[float]) -> Column:
    return intercept + sum(
        w * feature for w, feature in zip(weights, _feature_columns(), strict=True)
    )


def _sigmoid(log_odds: Column) -> Column:
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))
