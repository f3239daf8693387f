"""Insert-only bulk imports of customers and products.

An import maintains three tables in its output directory: the rows added so far, the lines rejected
by the last run, and ``customers`` or ``products``. Each run rebuilds the last of these from the
shop's current rows and the added rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.times import timestamp_lit
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.frames import union_by_name
from tillwake.operators.inserts import classify_import_lines, assign_surrogate_keys
from tillwake.operators.versions import to_change_records
from tillwake.session import truncate_lineage
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.defaults import TABLES_LOADED_AT
from tillwake.shop.schema import CUSTOMERS, PRODUCTS, SOURCE_CONSTRAINTS
from tillwake.sources.parquet import read_table
from tillwake.sources.warehouse import Table, Warehouse, replace

CUSTOMER_IMPORT_COLUMNS = {
    "line_id": ColumnType.BIGINT,
    "email": ColumnType.TEXT,
    "full_name": ColumnType.TEXT,
    "country": ColumnType.TEXT,
}
PRODUCT_IMPORT_COLUMNS = {
    "line_id": ColumnType.BIGINT,
    "sku": ColumnType.TEXT,
    "name": ColumnType.TEXT,
    "category": ColumnType.TEXT,
    "price": ColumnType.TEXT,
    "stock_qty": ColumnType.INT,
}

# Stricter than change log parsing: prices are entered manually, so never truncate or default them.
_PRICE_PATTERN = r"^\d{1,10}(?:\.\d{1,2})?\z"


def import_new_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert customers whose email does not exist yet, and return them with their assigned ids."""
    lines = read_table(spark, data_dir, "customer_imports", CUSTOMER_IMPORT_COLUMNS)
    warehouse = Warehouse.for_output(spark, out_dir, "import_new_customers")
    _, inserted = import_lines(
        lines, CUSTOMERS, open_shop(spark, data_dir), warehouse, now
    )
    return inserted.select("line_id", "id", "email", "full_name", "country")


def import_new_products(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TABLES_LOADED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert valid products whose SKU does not exist yet, and return each line's outcome."""
    raw_lines = read_table(spark, data_dir, "product_imports", PRODUCT_IMPORT_COLUMNS)
    price_text = F.col("price")
    price = F.when(
        price_text.rlike(_PRICE_PATTERN), price_text.try_cast(ColumnType.MONEY)
    )
    lines = raw_lines.withColumns({"price_text": price_text, "price": price})
    warehouse = Warehouse.for_output(spark, out_dir, "import_new_products")
    classified, _ = import_lines(
        lines, PRODUCTS, open_shop(spark, data_dir), warehouse, now
    )
    return classified.select("line_id", "sku", "price", "outcome")


def imported_table(source: SourceTable) -> Table:
    """Return the target table for imports of ``source``."""
    return Table(source.name, source.stored_columns, sort_by=(source.key,))


def added_table(source: SourceTable) -> Table:
    """Return the table of imported rows that do not exist in the shop's ``source`` table."""
    return Table(f"added_{source.name}", source.stored_columns)


def rejected_table(source: SourceTable) -> Table:
    """Return the table of lines rejected by the last import of ``source``."""
    return Table(f"rejected_{source.name}")


def import_lines(
    lines: DataFrame,
    source: SourceTable,
    shop: ShopSnapshot,
    warehouse: Warehouse,
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Import ``lines`` into the warehouse table for ``source``.

    Returns all lines with their ``outcome``, and the inserted lines with their new ids. Ids of
    deleted rows are never reused. A previously imported row gets a new id if the source has since
    assigned its id to another row.
    """
    table = imported_table(source)
    key = source.key
    natural_key = SOURCE_CONSTRAINTS[source].unique
    versions = shop.versions(source)
    current = truncate_lineage(shop.current(source))
    previous_imports = warehouse.read(added_table(source))
    retained_imports = truncate_lineage(
        _exclude_rows_in_source(previous_imports, versions, current, key, natural_key)
    )
    is_invalid = SOURCE_CONSTRAINTS[source].is_broken(
        name for name in source.columns if name in lines.columns
    )
    classified = truncate_lineage(
        classify_import_lines(
            lines, union_by_name([retained_imports, current]), natural_key, is_invalid
        )
    )

    max_id, max_version = (
        union_by_name([previous_imports, versions])
        .agg(F.max(key), F.max("_version"))
        .first()
    )
    outcome = F.col("outcome")
    timestamps = {
        name: timestamp_lit(now)
        for name, dtype in source.columns.items()
        if dtype is ColumnType.TIME
    }
    new_rows = classified.filter(outcome == "inserted").withColumns(timestamps)
    new_rows = to_change_records(new_rows, "c", (max_version or 0) + 1, now)
    rows_needing_ids = union_by_name([new_rows, retained_imports.filter("id_is_taken")])
    rows_with_ids = assign_surrogate_keys(
        rows_needing_ids, key, natural_key, max_id or 0
    )
    added = union_by_name(
        [retained_imports.filter("NOT id_is_taken"), rows_with_ids]
    ).select(*table.columns)
    warehouse.commit(
        [
            replace(added_table(source), added),
            replace(table, union_by_name([current, added])),
            replace(
                rejected_table(source),
                classified.filter(outcome == "rejected").drop("outcome"),
            ),
        ]
    )
    return classified, rows_with_ids.dropna(subset="line_id")


def _exclude_rows_in_source(
    added: DataFrame,
    versions: DataFrame,
    current: DataFrame,
    key: str,
    natural_key: str,
) -> DataFrame:
    """Drop added rows that match a source row, and flag id collisions in ``id_is_taken``.

    A row matches if its natural key is in ``current``, or appears with the same id in ``versions``.
    """
    source_ids = versions.select(key).distinct().withColumn("id_is_taken", F.lit(True))
    return (
        added.join(current.select(natural_key).distinct(), natural_key, "left_anti")
        .join(
            versions.select(key, natural_key).distinct(),
            [key, natural_key],
            "left_anti",
        )
        .join(source_ids, key, "left")
        .fillna({"id_is_taken": False})
    )
