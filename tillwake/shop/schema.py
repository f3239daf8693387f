"""Schemas and database constraints for the shop's six source tables."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwake.model import ColumnType, SourceTable
from tillwake.operators.constraints import TableConstraints

TOPIC_PREFIX = "shop.public."

_TIMESTAMP_COLUMNS = {"created_at": ColumnType.TIME, "updated_at": ColumnType.TIME}

CUSTOMERS = SourceTable(
    name="customers",
    topic=TOPIC_PREFIX + "customers",
    key="id",
    columns={
        "email": ColumnType.TEXT,
        "full_name": ColumnType.TEXT,
        "country": ColumnType.TEXT,
        **_TIMESTAMP_COLUMNS,
    },
)
PRODUCTS = SourceTable(
    name="products",
    topic=TOPIC_PREFIX + "products",
    key="id",
    columns={
        "sku": ColumnType.TEXT,
        "name": ColumnType.TEXT,
        "category": ColumnType.TEXT,
        "price": ColumnType.MONEY,
        "stock_qty": ColumnType.INT,
        "updated_at": ColumnType.TIME,
    },
)
ORDERS = SourceTable(
    name="orders",
    topic=TOPIC_PREFIX + "orders",
    key="order_id",
    columns={
        "customer_id": ColumnType.BIGINT,
        "status": ColumnType.TEXT,
        "total_amount": ColumnType.MONEY,
        **_TIMESTAMP_COLUMNS,
    },
)
ORDER_ITEMS = SourceTable(
    name="order_items",
    topic=TOPIC_PREFIX + "order_items",
    key="order_item_id",
    columns={
        "order_id": ColumnType.BIGINT,
        "product_id": ColumnType.BIGINT,
        "quantity": ColumnType.INT,
        "unit_price": ColumnType.MONEY,
    },
)
PAYMENTS = SourceTable(
    name="payments",
    topic=TOPIC_PREFIX + "payments",
    key="payment_id",
    columns={
        "order_id": ColumnType.BIGINT,
        "method": ColumnType.TEXT,
        "status": ColumnType.TEXT,
        "amount": ColumnType.MONEY,
        **_TIMESTAMP_COLUMNS,
    },
)
INVENTORY = SourceTable(
    name="inventory_events",
    topic=TOPIC_PREFIX + "inventory_events",
    key="event_id",
    columns={
        "product_id": ColumnType.BIGINT,
        "change_qty": ColumnType.INT,
        "reason": ColumnType.TEXT,
        "created_at": ColumnType.TIME,
    },
    insert_only=True,
)

SOURCES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, INVENTORY)

# Name of each source's raw change table, both in the data directory and in SQL.
VERSION_TABLES = {
    CUSTOMERS: "customer_versions",
    PRODUCTS: "product_versions",
    ORDERS: "order_versions",
    ORDER_ITEMS: "order_item_versions",
    PAYMENTS: "payment_versions",
    INVENTORY: "inventory_ledger",
}

# Allowed values for the source's enum columns. Order statuses are listed in funnel order.
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "success", "failed")
PAYMENT_METHODS = ("card", "bank_transfer", "ewallet")
STOCK_REASONS = ("sale", "restock", "adjustment")

# Order statuses for which payment has been collected.
SETTLED_STATUSES = ("paid", "shipped", "delivered")

# A customer is flagged as suspicious after this many failed payments within this window.
SUSPICIOUS_FAILURE_THRESHOLD = 5
SUSPICIOUS_FAILURE_WINDOW = timedelta(minutes=30)

SOURCE_CONSTRAINTS = {
    CUSTOMERS: TableConstraints(unique="email"),
    PRODUCTS: TableConstraints(at_least={"price": 0, "stock_qty": 0}, unique="sku"),
    ORDERS: TableConstraints(
        at_least={"total_amount": 0},
        one_of={"status": ORDER_STATUSES},
        refers_to={"customer_id": CUSTOMERS},
    ),
    ORDER_ITEMS: TableConstraints(
        at_least={"quantity": 1, "unit_price": 0},
        refers_to={"order_id": ORDERS, "product_id": PRODUCTS},
    ),
    PAYMENTS: TableConstraints(
        at_least={"amount": 0},
        one_of={"method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
        refers_to={"order_id": ORDERS},
    ),
    INVENTORY: TableConstraints(
        one_of={"reason": STOCK_REASONS}, refers_to={"product_id": PRODUCTS}
    ),
}


def has_status(*statuses: str) -> Column:
    """Return a predicate for rows with any of ``statuses`` (case- and whitespace-sensitive)."""
    return F.col("status").isin(*statuses)


def is_settled() -> Column:
    """Return a predicate for orders whose payment has been collected."""
    return has_status(*SETTLED_STATUSES)


def line_amount() -> Column:
    """Return the unrounded line total of an order item."""
    return F.col("quantity") * F.col("unit_price")
