"""Small test cases with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.builders import timestamp_at, make_envelope, epoch_millis, order
from tests.support import JOBS, assert_same_rows, to_tuples
from tillwake.shop.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS

NEXT_DAY = "2024-02-02"


@pytest.fixture
def run(spark, folder):
    return lambda name, **options: JOBS[name](spark, str(folder), **options)


def write_price_history(folder):
    """Write a product priced 5 at 9:00, sold at 10:00, repriced to 8 at 11:00, deleted at 12:00."""
    events = [
        ("c", 5, "09:00"),
        ("u", 5, "10:00"),
        ("u", 8, "11:00"),
        ("d", 0, "12:00"),
    ]
    changes = [
        (op, {"id": 1, "price": Decimal(price)}, timestamp_at(time))
        for op, price, time in events
    ]
    folder.store(
        PRODUCTS, [(op, row, n, ts) for n, (op, row, ts) in enumerate(changes)]
    )


def test_status_intervals_skip_out_of_order_versions(folder, run):
    events = [("pending", 1, "09:00"), ("shipped", 3, "10:00"), ("paid", 2, "11:00")]
    folder.store(
        ORDERS,
        [("u", order(1, status), n, timestamp_at(time)) for status, n, time in events],
    )
    folder.store(
        ORDERS,
        [
            ("d", {"id": 1}, 4, timestamp_at("12:00")),
            ("c", order(1), 5, timestamp_at("13:00")),
        ],
    )
    expected = [
        ("pending", timestamp_at("09:00"), timestamp_at("10:00")),
        ("shipped", timestamp_at("10:00"), timestamp_at("12:00")),
        ("paid", timestamp_at("13:00"), None),
    ]
    assert_same_rows(
        run("order_status_intervals")["status", "valid_from", "valid_to"], expected
    )


def test_price_history_ignores_updates_with_unchanged_price(folder, run):
    write_price_history(folder)
    expected = [
        (1, timestamp_at("09:00"), timestamp_at("11:00"), 5, None),
        (1, timestamp_at("11:00"), timestamp_at("12:00"), 8, 3),
    ]
    assert_same_rows(run("product_price_history"), expected)


def test_item_uses_list_price_as_of_sale_time(folder, run):
    write_price_history(folder)
    sales = enumerate(["08:59", "10:59", "11:00", "12:00"])
    item = {"product_id": 1, "unit_price": Decimal(6)}
    folder.store(
        ORDER_ITEMS,
        [("c", item | {"id": n}, 1, timestamp_at(time)) for n, time in sales],
    )
    priced_df = run("item_price_as_of")["order_item_id", "list_price", "discount"]
    assert_same_rows(
        priced_df, [(0, None, None), (1, 5, -1), (2, 8, 2), (3, None, None)]
    )


def test_snapshots_forward_fill_days_without_changes(folder, run):
    events = [("c", "pending", "01"), ("u", "paid", "03"), ("d", "paid", "04")]
    times = [timestamp_at("23:59", f"2024-02-{day}") for _, _, day in events]
    folder.store(
        ORDERS, [(op, order(1, s), n, times[n]) for n, (op, s, _) in enumerate(events)]
    )
    snapshots_df = run(
        "daily_status_snapshots", first_day=date(2024, 1, 31), last_day=date(2024, 2, 5)
    )
    statuses = enumerate(["pending", "pending", "paid"], 1)
    assert_same_rows(
        snapshots_df, [(date(2024, 2, day), status, 1, 10) for day, status in statuses]
    )


def test_revenue_uses_customer_country_as_of_order_time(folder, run):
    countries = enumerate([("ID", "09:00"), ("SG", "11:00")])
    folder.store(
        CUSTOMERS,
        [("u", {"id": 1, "country": c}, n, timestamp_at(t)) for n, (c, t) in countries],
    )
    order_times = enumerate(["08:00", "10:00", "10:30", "12:00"])
    folder.store(
        ORDERS,
        [
            ("c", order(n, created_at=timestamp_at(t)), 1, timestamp_at("13:00"))
            for n, t in order_times
        ],
    )
    expected = [(None, 1, 10), ("ID", 2, 20), ("SG", 1, 10)]
    assert_same_rows(run("revenue_by_country_as_of").drop("month"), expected)


def test_replica_is_compared_as_of_export_time(folder, run):
    folder.store(ORDERS, [("c", order(n), 1, timestamp_at("10:00")) for n in (1, 2, 3)])
    folder.log(
        ORDERS,
        [make_envelope("u", order(1, "shipped"), 2, timestamp_at("00:01", NEXT_DAY))],
    )
    folder.add("source_orders", [order(1), order(2, "PAID", "11"), order(4)])
    unmatched_rows = [(3, "extra", None, 1), (4, "missing", None, None)]
    differing_row = (2, "different", "status,total_amount", 1)
    assert_same_rows(run("source_replica_diff"), [differing_row, *unmatched_rows])


def test_consumer_lag_uses_latest_commit_after_offset_rewind(folder, run):
    folder.log_at(ORDERS, {3: "{}", 10: "{}"})
    folder.log_at(ORDERS, {10: "{}"})
    folder.log_at(ORDERS, {50: "{}"}, timestamp_at("11:00"))
    commits = {51: timestamp_at("11:30"), 10: timestamp_at("12:00")}
    folder.add(
        "consumer_commits", [(ORDERS.topic, 0, *commit) for commit in commits.items()]
    )
    expected = (
        ORDERS.topic,
        0,
        10,
        timestamp_at("12:00"),
        50,
        1,
        2,
        timestamp_at("10:00"),
    )
    assert to_tuples(run("consumer_lag")) == [expected]


def test_schema_drift_reports_new_field_from_first_occurrence(folder, run):
    extras = {"09:00": {}, "10:00": {"coupon": None}, "11:00": {"coupon": "B"}}
    for n, (time, extra) in enumerate(extras.items(), 1):
        folder.log(
            ORDERS, [make_envelope("c", order(n, **extra), n)], timestamp_at(time)
        )
    report = {row.field: tuple(row)[2:] for row in run("schema_drift_report").collect()}
    assert report["coupon"] == (
        False,
        2,
        1,
        timestamp_at("10:00"),
        timestamp_at("11:00"),
    )
    assert report["status"] == (
        True,
        3,
        0,
        timestamp_at("09:00"),
        timestamp_at("11:00"),
    )


def test_transaction_spread_ends_at_last_non_duplicate_change(folder, run):
    def add_transaction_id(message):
        return message.replace('"lsn"', '"txId": 9, "lsn"')

    folder.log(
        ORDERS, [add_transaction_id(make_envelope("c", order(n), n)) for n in (1, 2)]
    )
    folder.log(
        PAYMENTS,
        [add_transaction_id(make_envelope("d", {"id": 1}, 3))],
        timestamp_at("10:00:02"),
    )
    folder.log(
        ORDERS,
        [add_transaction_id(make_envelope("c", order(1), 1))],
        timestamp_at("11:00"),
    )
    assert to_tuples(run("transaction_spread")) == [
        (9, 3, 2, timestamp_at("10:00"), timestamp_at("10:00:02"), 2000)
    ]


def test_dead_letters_are_aggregated_by_day_and_reason(folder, run):
    # These messages are corrupted on purpose.
    folder.log(ORDERS, [None, "{}"], timestamp_at("09:00"))
    folder.log(ORDERS, ["{", make_envelope("t", {}, 1)], timestamp_at("23:59"))
    folder.log(ORDERS, ["["], timestamp_at("00:00", NEXT_DAY))
    expected = [
        (date(2024, 2, 1), "bad_json", 2, timestamp_at("09:00"), timestamp_at("23:59")),
        (
            date(2024, 2, 1),
            "missing_op",
            1,
            timestamp_at("09:00"),
            timestamp_at("09:00"),
        ),
        (
            date(2024, 2, 2),
            "bad_json",
            1,
            timestamp_at("00:00", NEXT_DAY),
            timestamp_at("00:00", NEXT_DAY),
        ),
    ]
    assert_same_rows(run("dead_letter_summary").drop("topic"), expected)


def test_row_is_reported_if_any_shadowed_change_was_captured_later(folder, run):
    missing_ts_message = make_envelope("d", {"id": 1}, 8).replace('"ts_ms"', '"other"')
    folder.log(
        ORDERS,
        [make_envelope("u", order(n), None) for n in (1, 2)] + [missing_ts_message],
    )
    folder.log(
        ORDERS,
        [
            make_envelope("u", order(n), 7, timestamp_at(t))
            for n, t in ((1, "10:01"), (2, "09:59"))
        ],
    )
    expected = (ORDERS.topic, 1, epoch_millis(timestamp_at("10:00")), 8, "d", 60_000)
    assert to_tuples(run("shadowed_changes")) == [expected]


def test_views_reflect_data_dir_regardless_of_query_text(spark, folder, run, tmp_path):
    count_query = "SELECT count(*) FROM IDENTIFIER('current_' || 'orders')"
    folder.store(ORDERS, [("c", order(n), 1, timestamp_at("10:00")) for n in (1, 2)])
    assert run("sql_over_current_views", query="SHOW VIEWS").count() == 12
    assert to_tuples(run("sql_over_current_views", query=count_query)) == [(2,)]

    spark.table("order_versions").limit(1).write.parquet(
        f"{tmp_path}/order_versions.parquet"
    )
    assert to_tuples(
        JOBS["sql_over_current_views"](spark, str(tmp_path), query=count_query)
    ) == [(1,)]
    with pytest.raises(AnalysisException, match="current_payments"):
        JOBS["sql_over_current_views"](
            spark, str(tmp_path), query="FROM current_payments"
        )
