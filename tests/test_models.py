"""Compare the models with NumPy reference implementations and with baselines on held-out data."""

from datetime import timedelta
from math import ceil

import numpy as np
import pytest

from tests.builders import DataFolder, timestamp_at, order, make_payment
from tests.support import query_duckdb, to_tuples
from tillwake.plans.models.demand import product_demand_forecast
from tillwake.plans.models.payment_risk import payment_failure_model
from tillwake.plans.models.value_tiers import customer_value_tiers
from tillwake.shop.defaults import FORECAST_START_DATE
from tillwake.shop.schema import ORDERS, PAYMENTS

TRAINING_DAY = timestamp_at("10:00", "2024-01-10")


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def fit_logistic_regression(features, labels):
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * p * (1 - p)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - p))
    return weights


@pytest.mark.parametrize("max_iterations", [2, 20])
def test_value_tiers_match_numpy_kmeans(spark, test_data, max_iterations):
    data_dir = test_data / "sf0.01"
    customer_spend_sql = """
        SELECT customer_id, sum(total_amount) AS spent FROM orders_now
        WHERE status IN ('paid', 'shipped', 'delivered') AND customer_id IS NOT NULL
        GROUP BY ALL HAVING spent > 0 ORDER BY customer_id"""
    customers = to_tuples(query_duckdb(data_dir, customer_spend_sql))
    log_spend = np.log([float(spent) for _, spent in customers])
    centroids = np.sort(log_spend)[
        [ceil(len(log_spend) * octile / 8) - 1 for octile in (1, 3, 5, 7)]
    ]
    for _ in range(max_iterations):
        tiers = np.abs(log_spend[:, None] - centroids).argmin(axis=1)
        for tier in set(tiers):
            centroids[tier] = log_spend[tiers == tier].mean()

    result_df = customer_value_tiers(
        spark, str(data_dir), max_iterations=max_iterations
    )
    assert sorted(to_tuples(result_df)) == [
        (*customer, tier + 1, pytest.approx(np.exp(centroids[tier]), rel=1e-9))
        for customer, tier in zip(customers, tiers, strict=True)
    ]


def test_customers_with_equal_spend_get_lowest_tier(spark, folder):
    orders = [order(n, amount="0.70", customer_id=n) for n in range(7)]
    folder.store(ORDERS, [("c", row, 1, timestamp_at("10:00")) for row in orders])
    assert (
        to_tuples(customer_value_tiers(spark, str(folder)).select("tier")) == [(1,)] * 7
    )


def test_payment_risk_outperforms_logistic_baseline_on_holdout(spark, test_data):
    data_dir = test_data / "sf0.1"
    labeled_payments_sql = """
        SELECT payment_id, (status = 'failed')::INT AS failed, created_at < '2024-01-15' AS trains,
               1 AS one, method IS NOT DISTINCT FROM 'card' AS card,
               method IS NOT DISTINCT FROM 'ewallet' AS ewallet, ln(1 + greatest(amount, 0)) AS size
        FROM payments_last_known
        WHERE status IN ('success', 'failed') AND created_at IS NOT NULL ORDER BY payment_id"""
    payments = query_duckdb(data_dir, labeled_payments_sql).to_pandas()
    feature_cols = ["one", "card", "ewallet", "size"]
    train = payments[payments.trains]
    holdout = payments[~payments.trains]
    weights = fit_logistic_regression(
        train[feature_cols].to_numpy(float), train.failed.to_numpy()
    )
    baseline = 1 / (1 + np.exp(-holdout[feature_cols].to_numpy(float) @ weights))

    scored = (
        payment_failure_model(spark, str(data_dir))
        .orderBy("payment_id")
        .toArrow()
        .to_pandas()
    )
    assert list(scored.payment_id) == list(holdout.payment_id)
    assert list(scored.failed) == list(holdout.failed)
    assert log_loss(scored.failed, scored.failure_probability) < log_loss(
        holdout.failed, baseline
    )


@pytest.mark.parametrize(
    "history", [[], ["success"] * 3, ["success", "failed", "success"]]
)
def test_payment_risk_with_sparse_history_ignores_holdout_labels(
    spark, folder, history
):
    train = [
        make_payment(n, 1, status, TRAINING_DAY) for n, status in enumerate(history)
    ]
    holdout = [
        make_payment(
            10 + n, 10 + n, status, timestamp_at("10:00"), method=None, amount=None
        )
        for n, status in enumerate(["success", "failed"])
    ]
    folder.store(
        PAYMENTS, [("u", row, 1, timestamp_at("10:00")) for row in train + holdout]
    )
    folder.store(ORDERS, [("c", order(11, customer_id=5), 1, timestamp_at("10:00"))])
    first, second = payment_failure_model(spark, str(folder)).collect()
    assert 0 < first.failure_probability == second.failure_probability < 1


def test_forecast_error_is_comparable_to_weekly_mean_on_holdout(spark, test_data):
    data_dir = test_data / "sf0.1"
    daily_sales_sql = """
        SELECT product_id, created_at::DATE - DATE '2024-01-22' AS day,
               -sum(change_qty)::INT AS units
        FROM ledger_events
        WHERE reason = 'sale' AND change_qty < 0 AND product_id IS NOT NULL
            AND day BETWEEN -63 AND 6
        GROUP BY ALL"""
    sales = query_duckdb(data_dir, daily_sales_sql).to_pandas()
    sales = sales.pivot(index="product_id", columns="day", values="units")
    sales = sales.reindex(columns=range(-63, 7)).fillna(0)
    sales = sales[sales.loc[:, :-1].sum(axis=1) > 0]
    train, actual = np.split(sales.to_numpy(), [63], axis=1)
    baseline = np.outer(
        train.sum(axis=1) / 9, train.reshape(-1, 7).sum(axis=0) / train.sum()
    )

    forecast_rows = sorted(to_tuples(product_demand_forecast(spark, str(data_dir))))
    assert [row[:3] for row in forecast_rows] == [
        (product, FORECAST_START_DATE + timedelta(days=day), units[day])
        for product, units in zip(sales.index, actual, strict=True)
        for day in range(7)
    ]
    forecast = np.array([row[3] for row in forecast_rows]).reshape(actual.shape)
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() <= 1.02 * ((baseline - actual) ** 2).sum()


def test_forecast_of_constant_demand_ignores_holdout_sales(spark, folder: DataFolder):
    tuesday = timestamp_at("12:00", "2024-01-23")
    weekly_sales = [
        (n, 1, -4, "sale", tuesday - timedelta(weeks=n)) for n in range(1, 12)
    ]
    holdout_sales = [
        (20, 1, -99, "sale", tuesday + timedelta(days=1)),
        (21, 2, -5, "sale", tuesday),
    ]
    invalid_sales = [
        (30, 1, 7, "sale", TRAINING_DAY),
        (31, None, -7, "sale", TRAINING_DAY),
    ]
    folder.add("inventory_ledger", weekly_sales * 2 + holdout_sales + invalid_sales)
    forecast_df = product_demand_forecast(spark, str(folder))
    expected_by_weekday = [
        (1, 0, 0),
        (1, 0, pytest.approx(4)),
        (1, 99, 0),
        *[(1, 0, 0)] * 4,
    ]
    assert to_tuples(forecast_df.orderBy("day").drop("day")) == expected_by_weekday


def test_forecast_upweights_recent_weeks_only_when_training_data_has_trend(
    spark, folder
):
    def forecast_total_units():
        return sum(
            units
            for *_, units in to_tuples(product_demand_forecast(spark, str(folder)))
        )

    mondays = {
        n: timestamp_at("12:00", "2024-01-22") - timedelta(weeks=n)
        for n in range(1, 10)
    }
    noisy_units = dict(zip(mondays, (5, 5, 5, 9, 5, 5, 5, 5, 1), strict=True))
    folder.add(
        "inventory_ledger",
        [(n, 1, -noisy_units[n], "sale", t) for n, t in mondays.items()],
    )
    assert forecast_total_units() == pytest.approx(5)
    folder.add(
        "inventory_ledger",
        [(-n, 1, 10 * n - 100, "sale", t) for n, t in mondays.items()],
    )
    assert forecast_total_units() > 65
