"""Daily product ranking, enriched with names from a dimension updated by the same stream."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwake.functions.numbers import REPORT_MONEY_TYPE
from tillwake.model import ColumnType, SourceTable
from tillwake.operators.frames import union_by_name, top_n_per_group
from tillwake.shop.schema import ORDER_ITEMS, PRODUCTS
from tillwake.shop.tables import DIM_PRODUCTS, FACT_ORDER_ITEMS, PRODUCT_SALES_DAILY
from tillwake.sources.warehouse import Table, TableWrite, append, replace
from tillwake.streaming.changes import BatchChanges
from tillwake.streaming.ingest import Ingest
from tillwake.streaming.runner import BatchContext
from tillwake.streaming.state import LatestState

TOP_N = 10

PRODUCT_NAMES = LatestState("product_names", PRODUCTS, ("name",), ignore_deletes=True)
DAILY_RANKING = Table(
    "top_products_daily",
    {
        "day": "date",
        "position": ColumnType.INT,
        "product_id": ColumnType.BIGINT,
        "product": ColumnType.TEXT,
        "units_sold": ColumnType.BIGINT,
        "revenue": REPORT_MONEY_TYPE,
    },
)


def _rank_products(
    batch: BatchContext, changes: Mapping[SourceTable, BatchChanges]
) -> Iterator[TableWrite]:
    """Re-rank only the days affected by the batch, then refresh product names for all days."""
    sales_rollup = PRODUCT_SALES_DAILY
    batch_sales = batch.keep(sales_rollup.partial(changes[ORDER_ITEMS].signed))
    name_updates = PRODUCT_NAMES.advance(changes[PRODUCTS])
    yield append(sales_rollup.table, batch_sales)
    yield append(PRODUCT_NAMES.rows.table, name_updates)

    affected_days = batch_sales.select("day").distinct()
    totals = sales_rollup.report(
        sales_rollup.merge(
            union_by_name(
                [batch_sales, batch.lookup(sales_rollup.table, affected_days)]
            )
        )
    )
    reranked = top_n_per_group(
        totals, ["day"], [F.desc("units_sold"), "product_id"], TOP_N
    )
    unchanged = batch.stored.read(DAILY_RANKING).join(affected_days, "day", "left_anti")
    ranking = batch.for_lookups(union_by_name([reranked, unchanged]).drop("product"))

    ranked_ids = ranking.select(F.col("product_id").alias("id"))
    product_names = PRODUCT_NAMES.rows.lookup(batch, ranked_ids, pending=name_updates)
    name_lookup = product_names.selectExpr("id AS product_id", "name AS product")
    enriched_ranking = ranking.join(name_lookup, "product_id", "left")
    yield replace(DAILY_RANKING, enriched_ranking.select(*DAILY_RANKING.columns))


RANKING_STREAM = Ingest(
    "stream_top_products_daily", [FACT_ORDER_ITEMS, DIM_PRODUCTS], [_rank_products]
)


def stream_top_products_daily(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain each day's top ten products by units sold, with their last known names.

    A product's name may arrive after its sales; until then, it is ranked with a null name.
    """
    return RANKING_STREAM.catch_up(spark, data_dir, out_dir).read(DAILY_RANKING)
