"""Jobs that join payments to orders, where either side may arrive first, days late or never.

A watermarked stream-stream join would drop late data and delay unmatched rows. These jobs instead
write a provisional result immediately and revise it for the payments that a later batch affects.
"""

from collections.abc import Iterator, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import (
    REPORT_MONEY_TYPE,
    ACCUMULATOR_MONEY_TYPE,
    to_money,
)
from tillwake.functions.times import to_epoch_millis
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.bursts import (
    aggregate_sessions,
    time_bucket,
    aggregate_time_buckets,
    sessionize_buckets,
)
from tillwake.operators.frames import first_per_group, union_by_name
from tillwake.operators.skew import salted_lookup_join
from tillwake.operators.versions import last_known_rows
from tillwake.session import truncate_lineage
from tillwake.shop.schema import (
    ORDERS,
    PAYMENTS,
    SUSPICIOUS_FAILURE_THRESHOLD,
    SUSPICIOUS_FAILURE_WINDOW,
    has_status,
)
from tillwake.shop.tables import FACT_ORDERS, FACT_PAYMENTS
from tillwake.sources.change_log import LOG_SORT_KEY
from tillwake.sources.warehouse import TableWrite, append
from tillwake.streaming.changes import BatchChanges
from tillwake.streaming.ingest import Ingest
from tillwake.streaming.runner import BatchContext
from tillwake.streaming.state import RevisionTable

# Maximum difference in log append time for a payment to match its order.
MATCH_WINDOW = timedelta(hours=1)

MATCHES = RevisionTable(
    "payment_order_matches",
    {
        "payment_id": ColumnType.BIGINT,
        "order_id": ColumnType.BIGINT,
        "amount": ColumnType.MONEY,
        "customer_id": ColumnType.BIGINT,
        "lag_ms": ColumnType.BIGINT,
    },
)
FAILURES = RevisionTable(
    "customer_failures",
    {
        "payment_id": ColumnType.BIGINT,
        "customer_id": ColumnType.BIGINT,
        "created_at": ColumnType.TIME,
        "amount": ColumnType.MONEY,
    },
)
# A copy of the failures and their aggregates, keyed by 30-minute bucket to co-locate recent rows.
FAILURES_BY_TIME = RevisionTable(
    "failures_by_time", {"stretch": ColumnType.BIGINT, **FAILURES.columns}
)
FAILURE_BUCKETS = RevisionTable(
    "failure_stretches",
    {
        "stretch": ColumnType.BIGINT,
        "customer_id": ColumnType.BIGINT,
        "first": ColumnType.TIME,
        "last": ColumnType.TIME,
        "events": ColumnType.BIGINT,
        "amount": ACCUMULATOR_MONEY_TYPE,
        "run_start": ColumnType.BIGINT,
        "run_end": ColumnType.BIGINT,
    },
)
ALERTS = RevisionTable(
    "failed_payment_alerts",
    {
        "customer_id": ColumnType.BIGINT,
        "first_failed": ColumnType.TIME,
        "last_failed": ColumnType.TIME,
        "failed_payments": ColumnType.BIGINT,
        "amount": REPORT_MONEY_TYPE,
    },
)


def _inserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("op") == "c")


def _deduplicate_inserts(changes: DataFrame, key: str) -> DataFrame:
    return first_per_group(_inserts(changes), [key], LOG_SORT_KEY)


def _match_payments(
    batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
) -> Iterator[TableWrite]:
    payments = changes[PAYMENTS]
    orders = changes[ORDERS]
    prior_payments = payments.earlier(_inserts(orders.signed).select("order_id"))
    affected_ids = batch.for_lookups(
        _inserts(union_by_name([payments.signed, prior_payments])).select("payment_id")
    )

    payment_inserts = truncate_lineage(
        _deduplicate_inserts(payments.with_history(affected_ids), "payment_id")
    )
    order_inserts = _deduplicate_inserts(
        orders.with_history(payment_inserts.select("order_id")), "order_id"
    )
    order_inserts = order_inserts.selectExpr(
        "order_id", "customer_id", "appended_at AS order_appended_at"
    )
    lag_ms = to_epoch_millis("appended_at") - to_epoch_millis("order_appended_at")
    is_match = F.abs(F.col("appended_at") - F.col("order_appended_at")) <= MATCH_WINDOW
    matches = salted_lookup_join(
        payment_inserts, order_inserts, ["order_id"], spread_by=["payment_id"]
    ).withColumns(
        {
            "customer_id": F.when(is_match, F.col("customer_id")),
            "lag_ms": F.when(is_match, lag_ms),
        }
    )
    yield append(
        MATCHES.table, MATCHES.revision(MATCHES.lookup(batch, affected_ids), matches)
    )


def _compute_failure_revisions(
    batch: BatchContext, payments: BatchChanges, orders: BatchChanges
) -> DataFrame:
    """Return the batch's revisions to the failed payments attributed to each customer."""
    prior_failures = payments.earlier(orders.accepted.select("order_id")).filter(
        has_status("failed")
    )
    affected_ids = batch.for_lookups(
        union_by_name([payments.accepted, prior_failures]).select("payment_id")
    )
    latest_payments = last_known_rows(payments.with_history(affected_ids), "payment_id")
    failed_payments = truncate_lineage(latest_payments.filter(has_status("failed")))
    order_customers = last_known_rows(
        orders.with_history(failed_payments.select("order_id")), "order_id"
    )
    order_customers = order_customers.select("order_id", "customer_id").filter(
        F.col("customer_id") != 0
    )
    failures = salted_lookup_join(
        failed_payments,
        order_customers,
        ["order_id"],
        spread_by=["payment_id"],
        how="inner",
    )
    return truncate_lineage(
        FAILURES.revision(FAILURES.lookup(batch, affected_ids), failures)
    )


def _expand_time_buckets(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    ranges = df.selectExpr(
        f"{start_expr} AS low", f"{end_expr} AS high", "customer_id"
    ).distinct()
    return ranges.selectExpr("explode(sequence(low, high)) AS stretch", "customer_id")


def _build_alerts(buckets: DataFrame) -> DataFrame:
    sessions = aggregate_sessions(buckets, "customer_id").filter(
        F.col("events") >= SUSPICIOUS_FAILURE_THRESHOLD
    )
    return sessions.withColumn("amount", to_money(F.col("amount"))).toDF(
        *ALERTS.columns
    )


def _update_alerts(
    batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
) -> Iterator[TableWrite]:
    """Recompute the changed 30-minute buckets and the alerts for overlapping or adjacent sessions.

    A late payment can merge two sessions, and a corrected payment can split one.
    """
    revisions = _compute_failure_revisions(batch, changes[PAYMENTS], changes[ORDERS])
    bucketed_revisions = revisions.select(
        time_bucket("created_at", SUSPICIOUS_FAILURE_WINDOW).alias("stretch"), "*"
    )
    changed_keys = bucketed_revisions.select("stretch", "customer_id").distinct()
    failures = FAILURES_BY_TIME.lookup(batch, changed_keys, pending=bucketed_revisions)
    recomputed = aggregate_time_buckets(failures, "customer_id", "created_at", "amount")

    nearby_buckets = FAILURE_BUCKETS.lookup(
        batch, _expand_time_buckets(changed_keys, "stretch - 1", "stretch + 1")
    )
    session_bucket_keys = batch.for_lookups(
        _expand_time_buckets(nearby_buckets, "run_start", "run_end")
    )
    old_buckets = batch.for_lookups(FAILURE_BUCKETS.lookup(batch, session_bucket_keys))
    unchanged = old_buckets.join(changed_keys, changed_keys.columns, "left_anti")
    new_buckets = batch.keep(
        sessionize_buckets(
            union_by_name([unchanged, recomputed]),
            "customer_id",
            SUSPICIOUS_FAILURE_WINDOW,
        )
    )
    yield append(FAILURES.table, revisions)
    yield append(FAILURES_BY_TIME.table, bucketed_revisions)
    yield append(
        FAILURE_BUCKETS.table, FAILURE_BUCKETS.revision(old_buckets, new_buckets)
    )
    yield append(
        ALERTS.table,
        ALERTS.revision(_build_alerts(old_buckets), _build_alerts(new_buckets)),
    )


MATCH_STREAM = Ingest(
    "stream_payment_order_match", [FACT_PAYMENTS, FACT_ORDERS], [_match_payments]
)
ALERT_STREAM = Ingest(
    "stream_failed_payment_alerts", [FACT_PAYMENTS, FACT_ORDERS], [_update_alerts]
)


def stream_payment_order_match(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Match each payment insert to its order insert if they were logged at most an hour apart.

    ``lag_ms`` is negative if the payment arrived first. Unmatched payments have null ``lag_ms``
    and ``customer_id``.
    """
    return MATCHES.read(MATCH_STREAM.catch_up(spark, data_dir, out_dir))


def stream_failed_payment_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per session of five or more failed payments by the same customer.

    A gap of more than 30 minutes between failures ends a session.
    """
    return ALERTS.read(ALERT_STREAM.catch_up(spark, data_dir, out_dir))
