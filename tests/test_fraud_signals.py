from datetime import timedelta

import pytest

from tests.builders import timestamp_at, order, make_payment
from tests.support import to_tuples
from tillwake.plans.reports.payments import failed_payment_bursts, failed_payment_signal
from tillwake.shop.schema import ORDERS, PAYMENTS

MID_WINDOW_TIMES = [timestamp_at("00:10")] * 3

# Failed payment timestamps by customer ID.
FAILURE_TIMES = {
    1: [timestamp_at("00:00:01"), *MID_WINDOW_TIMES, timestamp_at("00:30:59")],
    2: [timestamp_at("00:00:59"), *MID_WINDOW_TIMES, timestamp_at("00:31:00")],
    3: [
        timestamp_at("00:00") - timedelta(days=9),
        timestamp_at("00:00"),
        *MID_WINDOW_TIMES,
        timestamp_at("00:30"),
    ],
    4: [timestamp_at("00:00"), *MID_WINDOW_TIMES],
    None: [timestamp_at("00:10")] * 5,
}


@pytest.fixture
def data_dir(folder) -> str:
    orders, payments = [], []
    for order_id, (customer_id, failure_times) in enumerate(FAILURE_TIMES.items()):
        orders.append(
            ("c", order(order_id, customer_id=customer_id), 1, timestamp_at("00:00"))
        )
        for attempt, failed_at in enumerate(failure_times):
            payments.append(
                (
                    "u",
                    make_payment(
                        10 * order_id + attempt, order_id, "failed", failed_at
                    ),
                    1,
                    failed_at,
                )
            )
    folder.store(ORDERS, orders)
    folder.store(PAYMENTS, payments * 2)
    return str(folder)


def test_signal_measures_full_history_span_at_minute_granularity(spark, data_dir):
    flagged_df = failed_payment_signal(spark, data_dir)
    assert to_tuples(flagged_df) == [
        (1, 5, timestamp_at("00:00:01"), timestamp_at("00:30:59"))
    ]


def test_burst_detection_uses_exact_window_and_ignores_older_failures(spark, data_dir):
    assert to_tuples(failed_payment_bursts(spark, data_dir)) == [
        (25, 3, timestamp_at("00:30"), 5)
    ]
