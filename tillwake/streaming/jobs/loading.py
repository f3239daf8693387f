"""Jobs that load the CDC topics into the fact and dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import sum_money
from tillwake.operators.encoding import build_snapshot_messages
from tillwake.operators.frames import union_by_name
from tillwake.session import resolve_output_dir
from tillwake.shop import tables
from tillwake.shop.data import read_export
from tillwake.shop.defaults import EXPORT_LSN, EXPORTED_AT
from tillwake.shop.order_state import LIVE_ORDERS_SINK
from tillwake.shop.schema import ORDERS, line_amount
from tillwake.sources.change_tables import ChangeTable
from tillwake.sources.warehouse import Warehouse
from tillwake.streaming.ingest import DEAD_LETTERS, Ingest, rollup_sink

FULL_INGEST = Ingest(
    "ingest_all_topics",
    tables=tables.CHANGE_TABLES,
    sinks=[
        *(rollup_sink(rollup.source, rollup) for rollup in tables.ROLLUPS),
        LIVE_ORDERS_SINK,
    ],
    monitored=True,
)
CUSTOMER_INGEST = Ingest("ingest_customers", [tables.DIM_CUSTOMERS])
PRODUCT_INGEST = Ingest("ingest_products", [tables.DIM_PRODUCTS])
ORDER_INGEST = Ingest("ingest_orders", [tables.FACT_ORDERS])
ORDER_HISTORY_INGEST = Ingest("ingest_order_history", [tables.ORDER_HISTORY])
ITEM_INGEST = Ingest("ingest_order_items", [tables.FACT_ORDER_ITEMS])
PAYMENT_INGEST = Ingest("ingest_payments", [tables.FACT_PAYMENTS])
INVENTORY_INGEST = Ingest("ingest_inventory_events", [tables.FACT_INVENTORY])

_VERSIONING_COLUMNS = ("_version", "is_deleted")
_CAPTURE_COLUMNS = ("event_time", "op")


def ingest_all_topics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest six topics into seven tables, three rollups and the dead-letter table.

    Returns a row count and a control total per output. ``out_dir`` can then be used as the data
    directory for the reports, which read the stored rollups from it.
    """
    return control_totals(FULL_INGEST.catch_up(spark, data_dir, out_dir))


def ingest_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the customer topic into the versioned customer dimension."""
    warehouse = CUSTOMER_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(tables.DIM_CUSTOMERS, warehouse, *_VERSIONING_COLUMNS)


def ingest_products(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the product topic into the versioned product dimension."""
    warehouse = PRODUCT_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(tables.DIM_PRODUCTS, warehouse, *_VERSIONING_COLUMNS)


def ingest_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the order topic into the versioned order fact table, partitioned by creation month."""
    warehouse = ORDER_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(tables.FACT_ORDERS, warehouse, *_VERSIONING_COLUMNS)


def ingest_order_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load all order changes, including deletes, partitioned by capture month for time travel."""
    warehouse = ORDER_HISTORY_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(
        tables.ORDER_HISTORY, warehouse, *_CAPTURE_COLUMNS, *_VERSIONING_COLUMNS
    )


def ingest_order_items(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the order item topic into the versioned item fact table, with revenue per line item."""
    warehouse = ITEM_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(
        tables.FACT_ORDER_ITEMS, warehouse, "revenue", *_VERSIONING_COLUMNS
    )


def ingest_payments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the payment topic into the versioned payment fact table, allowing unknown order IDs."""
    warehouse = PAYMENT_INGEST.catch_up(spark, data_dir, out_dir)
    return _read_stored_rows(tables.FACT_PAYMENTS, warehouse, *_VERSIONING_COLUMNS)


def ingest_inventory_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the inventory topic into the inventory fact table, ignoring updates and deletes."""
    return _read_stored_rows(
        tables.FACT_INVENTORY, INVENTORY_INGEST.catch_up(spark, data_dir, out_dir)
    )


def initial_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    *,
    taken_at: datetime = EXPORTED_AT,
    lsn: int = EXPORT_LSN,
    out_dir: str | None = None,
) -> DataFrame:
    """Bootstrap the order fact table from a source export taken at log position ``lsn``.

    The rows pass through the order ingest as snapshot messages, so a repeated load is deduplicated
    as a redelivery, and ``ingest_orders`` can continue incrementally in the same ``out_dir``.
    """
    messages = build_snapshot_messages(
        read_export(spark, data_dir, ORDERS), ORDERS, taken_at, lsn
    )
    warehouse = ORDER_INGEST.load(
        messages, resolve_output_dir(spark, out_dir, "initial_snapshot_load")
    )
    return _read_stored_rows(
        tables.FACT_ORDERS, warehouse, *_CAPTURE_COLUMNS, *_VERSIONING_COLUMNS
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and a control total for each output of the full ingest."""
    table_measures = {
        tables.DIM_CUSTOMERS: "is_deleted",
        tables.DIM_PRODUCTS: "price",
        tables.FACT_ORDERS: "total_amount",
        tables.ORDER_HISTORY: "total_amount",
        tables.FACT_ORDER_ITEMS: line_amount(),
        tables.FACT_PAYMENTS: "amount",
        tables.FACT_INVENTORY: "change_qty",
    }
    rollup_measures = {
        tables.REVENUE_PER_MINUTE: "revenue",
        tables.PRODUCT_SALES_DAILY: "revenue",
        tables.PAYMENT_STATUS_HOURLY: "total_amount",
    }
    values_by_table = {
        table.name: table.read(warehouse).select(measure)
        for table, measure in table_measures.items()
    }
    for rollup, measure in rollup_measures.items():
        values_by_table[rollup.name] = rollup.merge(
            warehouse.read(rollup.table)
        ).select(measure)
    values_by_table[DEAD_LETTERS.name] = warehouse.read(DEAD_LETTERS).select(F.lit(0))

    labelled_values = [
        df.toDF("value").selectExpr(
            f"'{name}' AS table_name", "true AS is_row", "value"
        )
        for name, df in values_by_table.items()
    ]
    # Add a placeholder row per output so that empty tables still appear in the result.
    placeholders = warehouse.spark.range(1).select(
        F.explode(F.lit(list(values_by_table))).alias("table_name")
    )
    grouped = union_by_name([*labelled_values, placeholders]).groupBy("table_name")
    return grouped.agg(
        F.count("is_row").alias("row_count"), sum_money("value").alias("control_total")
    )


def _read_stored_rows(
    table: ChangeTable, warehouse: Warehouse, *extra_columns: str
) -> DataFrame:
    return table.read(warehouse).select(
        table.source.key, *table.source.columns, *extra_columns
    )
