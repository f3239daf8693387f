"""Report tests on a four-order dataset with hand-computed expected results.

Order 1 is paid and shipped, 2 is cancelled and deleted, 3 is paid and 4 is still pending. The
reports must return the same results from preloaded tables and from an ingested warehouse.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import DataFolder, timestamp_at, make_envelope, order, make_payment
from tests.support import JOBS, assert_same_rows
from tillwake.shop.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillwake.streaming.jobs.loading import FULL_INGEST

NOW = {"now": timestamp_at("10:10")}
DAY = date(2024, 2, 1)

# Order ID -> (creation time, customer ID, quantity, unit price). Order n is for product n.
PLACED_ORDERS = {
    1: ("10:00:05", 1, 2, 89),
    2: ("10:00:20", 2, 1, 29),
    3: ("10:01:10", 1, 1, 239),
    4: ("10:08:00", 3, 1, 59),
}
UPDATES = [
    (1, "10:01:30", "paid", "success"),
    (2, "10:01:40", "cancelled", "failed"),
    (3, "10:02:00", "paid", "success"),
    (1, "10:06:00", "shipped", None),
]

COUNT_ORDER_CHANGES = "SELECT count(DISTINCT order_id, _version) FROM ORDER_VERSIONS"

EXPECTED_RESULTS = [
    ("active_orders", {}, [(3,)]),
    ("order_funnel", {}, [("pending", 1, 1), ("paid", 2, 1), ("shipped", 3, 1)]),
    ("order_conversion", {}, [(1, 3, 33.33)]),
    ("cancel_rate_daily", {}, [(DAY, 1, 4, 25.0)]),
    (
        "recent_revenue_buckets",
        {},
        [(timestamp_at("10:01"), 1, 239), (timestamp_at("10:00"), 1, 178)],
    ),
    ("revenue_today", NOW, [(417, 2)]),
    (
        "revenue_timeseries",
        NOW | {"span": timedelta(seconds=599)},
        [(timestamp_at("10:01"), 239, 1)],
    ),
    ("payment_success_hourly", {}, [(timestamp_at("10:00"), 2, 1, 66.67)]),
    ("payment_success_rate", NOW, [(66.67,)]),
    ("payment_success_rate", NOW | {"span": timedelta(seconds=599)}, [(None,)]),
    ("customer_lifetime_value", {}, [("Customer 1", "NO", 417, 2)]),
    (
        "top_products",
        NOW | {"n": 2},
        [("Product 1", "Toys", 2, 178), ("Product 2", "Toys", 1, 29)],
    ),
    ("net_product_sales", {}, [(DAY, "Toys", 2, 3, 417)]),
    ("distinct_estimates", NOW, [(2, 2, 2, 3)]),
    ("distinct_estimates", NOW | {"all_versions": True}, [(3, 3, 3, 8)]),
    (
        "late_orders",
        NOW | {"deadline": timedelta(minutes=5)},
        [(DAY, 2, 1, 1, 270, 480)],
    ),
    (
        "failed_payment_signal",
        {"min_failures": 1},
        [(2, 1, timestamp_at("10:00:20"), timestamp_at("10:00:20"))],
    ),
    ("failed_payment_signal", {"min_failures": 1, "include_deleted": False}, []),
    ("order_payment_reconciliation", {}, []),
    ("orphan_rows", {}, []),
    ("sql_over_current_views", {"query": COUNT_ORDER_CHANGES}, [(9,)]),
    (
        "sql_over_current_views",
        {"query": "SELECT sum(quantity) FROM current_order_items"},
        [(4,)],
    ),
    (
        "multi_window_metrics",
        NOW,
        [
            ("current", "5 minutes", 0, 0),
            ("current", "15 minutes", 2, 417),
            ("current", "1 hour", 2, 417),
            ("versions", "5 minutes", 0, 0),
            ("versions", "15 minutes", 3, 595),
            ("versions", "1 hour", 3, 595),
        ],
    ),
    (
        "state_now_vs_past",
        NOW,
        [
            ("5 minutes ago", "cancelled", 1),
            ("5 minutes ago", "paid", 2),
            ("current", "paid", 1),
            ("current", "pending", 1),
            ("current", "shipped", 1),
        ],
    ),
]


def build_sample_changes() -> dict:
    changes = {
        source: [] for source in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
    }
    orders, payments = {}, {}
    for n, (time_of_day, customer_id, quantity, price) in PLACED_ORDERS.items():
        created_at = timestamp_at(time_of_day)
        amount = Decimal(quantity * price)
        orders[n] = order(
            n, "pending", str(amount), customer_id=customer_id, created_at=created_at
        )
        payments[n] = make_payment(n, n, "pending", created_at, amount=amount)
        common_fields = {"id": n, "created_at": created_at, "updated_at": created_at}
        item = {
            "order_id": n,
            "product_id": n,
            "quantity": quantity,
            "unit_price": Decimal(price),
        }
        inserts = {
            CUSTOMERS: common_fields | {"full_name": f"Customer {n}", "country": "NO"},
            PRODUCTS: common_fields | {"name": f"Product {n}", "category": "Toys"},
            ORDERS: orders[n],
            ORDER_ITEMS: common_fields | item,
            PAYMENTS: payments[n],
        }
        for source, row in inserts.items():
            changes[source].append(("c", row, 1, created_at))
    for version, (n, time_of_day, order_status, payment_status) in enumerate(
        UPDATES, 2
    ):
        updated_order = orders[n] | {
            "status": order_status,
            "updated_at": timestamp_at(time_of_day),
        }
        changes[ORDERS].append(("u", updated_order, version, timestamp_at(time_of_day)))
        if payment_status:
            changes[PAYMENTS].append(
                (
                    "u",
                    payments[n] | {"status": payment_status},
                    version,
                    timestamp_at(time_of_day),
                )
            )
    for source in (ORDERS, ORDER_ITEMS, PAYMENTS):
        changes[source].append(("d", {"id": 2}, 9, timestamp_at("10:07")))
    return changes


@pytest.fixture(scope="module", params=["loaded", "ingested"])
def data_dir(request, spark, tmp_path_factory) -> str:
    folder = DataFolder(tmp_path_factory.mktemp("morning"))
    for source, changes in build_sample_changes().items():
        folder.store(source, changes * 2)
        folder.log(source, [make_envelope(*change) for change in reversed(changes * 2)])
    if request.param == "loaded":
        return str(folder)
    return FULL_INGEST.catch_up(spark, str(folder), None).root


@pytest.mark.parametrize(("name", "options", "answer"), EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, data_dir, name, options, answer):
    assert_same_rows(JOBS[name](spark, data_dir, **options), answer)
