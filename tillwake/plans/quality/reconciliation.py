"""Reconciliation checks between datasets that are expected to match."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import to_money, total
from tillwake.functions.times import truncate_to_millis, timestamp_lit, truncate_time
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.envelopes import decode_accepted_changes, extract_source_rows
from tillwake.operators.frames import first_per_group, union_by_name
from tillwake.operators.versions import is_not_deleted
from tillwake.plans.reports.products import replay_stock_ledger
from tillwake.plans.reports.wide_orders import orders_with_totals
from tillwake.shop.data import open_shop, read_export
from tillwake.shop.defaults import EXPORTED_AT
from tillwake.shop.schema import ORDERS, PRODUCTS, is_settled
from tillwake.shop.tables import REVENUE_PER_MINUTE
from tillwake.sources.change_log import read_messages


def source_replica_diff(
    spark: SparkSession, data_dir: str, *, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Return orders that are missing, extra or different in the replica versus the source export.

    The replica is the stored table plus the change log, both as of ``exported_at``. When both
    contain the same version, the stored row takes precedence because it is what readers see.
    """
    messages = read_messages(spark, data_dir, [ORDERS])
    log_rows = extract_source_rows(decode_accepted_changes(messages, [ORDERS]), ORDERS)
    stored_rows = (
        open_shop(spark, data_dir).versions(ORDERS).withColumn("is_stored", F.lit(True))
    )
    versions = union_by_name([stored_rows, log_rows]).filter(
        F.col("event_time") <= timestamp_lit(exported_at)
    )
    precedence = [
        F.desc(name) for name in ("_version", "is_stored", "is_deleted", "event_time")
    ]
    replica = first_per_group(versions, [ORDERS.key], precedence).filter(
        is_not_deleted()
    )
    return find_replica_mismatches(
        read_export(spark, data_dir, ORDERS), replica, ORDERS
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted orders whose total does not match their line items or payments.

    The expected paid amount is the order total for settled orders and zero otherwise.
    """
    orders = orders_with_totals(open_shop(spark, data_dir)).dropna(
        subset="total_amount"
    )
    expected_paid = F.when(is_settled(), F.col("total_amount")).otherwise(0)
    checks = F.array(
        _build_check_result("items", F.col("total_amount"), F.col("items_amount")),
        _build_check_result("payments", expected_paid, F.col("paid_amount")),
    )
    expected = F.col("expected")
    actual = F.col("actual")
    mismatches = orders.select("order_id", F.inline(checks)).filter(actual != expected)
    amounts = {"expected": expected, "actual": actual, "difference": actual - expected}
    return mismatches.withColumns(
        {name: to_money(value) for name, value in amounts.items()}
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's reported stock to its ledger, with stock-outs and oversold units."""
    shop = open_shop(spark, data_dir)
    is_stockout = (F.col("previous_balance") > 0) & (F.col("balance") == 0)
    ledger = replay_stock_ledger(shop).groupBy("product_id")
    ledger_totals = ledger.agg(
        F.sum(F.col("change_qty") + F.col("shortfall")).alias("ledger_stock"),
        F.count_if(is_stockout).alias("stockouts"),
        F.sum("shortfall").alias("oversold_units"),
    )
    reported = shop.current(PRODUCTS).selectExpr(
        "id AS product_id", "stock_qty AS reported_stock"
    )
    difference = (F.col("reported_stock") - F.col("ledger_stock")).alias("difference")
    return reported.join(ledger_totals, "product_id").select(
        "product_id",
        "reported_stock",
        "ledger_stock",
        difference,
        "stockouts",
        "oversold_units",
    )


def revenue_rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where the append-only revenue rollup differs from current settled orders."""
    shop = open_shop(spark, data_dir)
    rollup = shop.buckets(REVENUE_PER_MINUTE).toDF(
        "minute", "rollup_orders", "rollup_revenue"
    )
    settled = shop.current(ORDERS).filter(is_settled()).dropna(subset="created_at")
    facts = settled.select(
        truncate_time("minute", "created_at").alias("minute"),
        F.lit(1).alias("fact_orders"),
        F.col("total_amount").alias("fact_revenue"),
    )
    count_columns = ["rollup_orders", "fact_orders"]
    amount_columns = ["rollup_revenue", "fact_revenue"]
    return (
        union_by_name([rollup, facts])
        .groupBy("minute")
        .agg(*[total(name).alias(name) for name in count_columns + amount_columns])
        .filter("rollup_orders != fact_orders OR rollup_revenue != fact_revenue")
        .withColumns({name: to_money(F.col(name)) for name in amount_columns})
    )


def comparable_values(source: SourceTable) -> Column:
    """Build a struct of row values, truncating timestamps to milliseconds to match the replica."""
    return F.struct(
        *[
            (
                truncate_to_millis(name).alias(name)
                if column_type is ColumnType.TIME
                else name
            )
            for name, column_type in source.columns.items()
        ]
    )


def find_replica_mismatches(
    export: DataFrame, replica: DataFrame, source: SourceTable
) -> DataFrame:
    """Return the keys and columns that differ between an export and a replica's current rows."""
    values = comparable_values(source)
    export_rows = export.select(F.col("id").alias(source.key), values.alias("original"))
    replica_rows = replica.select(source.key, values.alias("copy"), "_version")
    expected = F.col("original")
    actual = F.col("copy")
    mismatch_type = F.when(actual.isNull(), "missing").when(expected.isNull(), "extra")
    diff_columns = [
        F.when(~expected[name].eqNullSafe(actual[name]), name)
        for name in source.columns
    ]
    return (
        export_rows.join(replica_rows, source.key, "full")
        .filter(~expected.eqNullSafe(actual))
        .select(
            source.key,
            mismatch_type.otherwise("different").alias("problem"),
            F.when(mismatch_type.isNull(), F.concat_ws(",", *diff_columns)).alias(
                "differing_columns"
            ),
            F.col("_version").alias("replica_version"),
        )
    )


def _build_check_result(name: str, expected: Column, actual: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        expected.alias("expected"),
        actual.alias("actual"),
    )
