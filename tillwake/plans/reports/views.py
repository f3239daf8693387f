"""Ad-hoc SQL for analysts, over views that handle row versions and deletes for them."""

from pyspark.sql import DataFrame, SparkSession

from tillwake.model import SourceTable
from tillwake.shop.data import ShopSnapshot, open_shop
from tillwake.shop.schema import SOURCES, VERSION_TABLES

# Pre-aggregate before each join so that a skewed order or customer key contributes few rows.
COLLECTED_BY_COUNTRY_AND_METHOD_SQL = """
WITH per_order AS (
    SELECT order_id, method, count(*) AS payments, sum(amount) AS amount
    FROM current_payments
    WHERE status = 'success'
    GROUP BY order_id, method
),
per_customer AS (
    SELECT o.customer_id, p.method, sum(p.payments) AS payments, sum(p.amount) AS amount
    FROM per_order AS p
    LEFT JOIN current_orders AS o ON o.order_id = p.order_id
    GROUP BY o.customer_id, p.method
)
SELECT c.country, p.method, sum(p.payments) AS payments,
       try_cast(coalesce(sum(p.amount), 0) AS DECIMAL(18, 2)) AS amount
FROM per_customer AS p
LEFT JOIN current_customers AS c ON c.id = p.customer_id
GROUP BY c.country, p.method
"""


def sql_over_current_views(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = COLLECTED_BY_COUNTRY_AND_METHOD_SQL,
) -> DataFrame:
    """Run a Spark SQL ``query`` against views such as ``order_versions`` and ``current_orders``.

    The default query returns the amount collected by customer country and payment method.
    Only tables referenced by the query need to exist.
    """
    register_views(open_shop(spark, data_dir), spark)
    return spark.sql(query)


def view_names(source: SourceTable) -> tuple[str, str]:
    """Return the names of a source's all-versions view and current-state view."""
    return VERSION_TABLES[source], f"current_{source.name}"


def register_views(shop: ShopSnapshot, spark: SparkSession) -> None:
    """Register both temp views for each available table and drop the views of missing tables."""
    for source in SOURCES:
        for view_name, read_fn in zip(
            view_names(source), (shop.versions, shop.current), strict=True
        ):
            if shop.has(source):
                read_fn(source).createOrReplaceTempView(view_name)
            else:
                spark.catalog.dropTempView(view_name)
