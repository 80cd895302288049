"""Queries that deduplicate and aggregate the sales data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from fleetlake.analytics.sales import revenue_concentration
from fleetlake.operators.dedup import deduplicate_by_max
from fleetlake.operators.tabular import cross_tabulate, collect_sorted_lists
from fleetlake.sources.tables import RETAIL_COLUMNS, read_table

SIZE_COLUMNS = {
    "Small": "size_small",
    "Medium": "size_medium",
    "Large": "size_large",
    None: "size_null",
}


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of the twelve retail columns."""
    return (
        read_table(spark, data_dir, "outlet_sales").select(*RETAIL_COLUMNS).distinct()
    )


DISTINCT_SALES_SQL = "SELECT DISTINCT * EXCLUDE (line_id) FROM outlet_sales"


def dedup_by_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("item_type",)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row with the highest line ID."""
    return deduplicate_by_max(
        read_table(spark, data_dir, "outlet_sales"), keys, by=["line_id"]
    )


LAST_LINE_PER_TYPE_SQL = """
FROM outlet_sales QUALIFY line_id = max(line_id) OVER (PARTITION BY item_type)
"""


def agg_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean list price per item type."""
    return _price_by(read_table(spark, data_dir, "outlet_sales"), "item_type")


PRICE_BY_TYPE_SQL = """
SELECT item_type, sum(item_mrp) AS total_mrp, avg(item_mrp) AS avg_mrp
FROM outlet_sales GROUP BY ALL
"""


def agg_price_by_type_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean list price per item type and outlet size."""
    return _price_by(
        read_table(spark, data_dir, "outlet_sales"), "item_type", "outlet_size"
    )


PRICE_BY_TYPE_AND_SIZE_SQL = """
SELECT item_type, outlet_size, sum(item_mrp) AS total_mrp, avg(item_mrp) AS avg_mrp
FROM outlet_sales GROUP BY ALL
"""


def agg_collect_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each outlet's items into a sorted list."""
    sales = read_table(spark, data_dir, "outlet_sales")
    return collect_sorted_lists(
        sales, ["outlet_identifier"], "item_identifier", "item_list"
    )


OUTLET_ITEM_LISTS_SQL = """
SELECT outlet_identifier,
       [item FOR item IN list_sort(list(item_identifier)) IF item IS NOT NULL] AS item_list
FROM outlet_sales GROUP BY outlet_identifier
"""


def agg_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean list price per item type, pivoted on outlet size."""
    sales = read_table(spark, data_dir, "outlet_sales")
    return cross_tabulate(
        sales, ["item_type"], "outlet_size", SIZE_COLUMNS, avg("item_mrp")
    )


PRICE_PIVOT_SQL = """
SELECT item_type,
       avg(item_mrp) FILTER (outlet_size = 'Small') AS size_small,
       avg(item_mrp) FILTER (outlet_size = 'Medium') AS size_medium,
       avg(item_mrp) FILTER (outlet_size = 'Large') AS size_large,
       avg(item_mrp) FILTER (outlet_size IS NULL) AS size_null
FROM outlet_sales GROUP BY item_type
"""


def item_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue and compute their cumulative share of total revenue."""
    return revenue_concentration(read_table(spark, data_dir, "outlet_sales"))


REVENUE_CONCENTRATION_SQL = """
SELECT *, row_number() OVER leaders AS revenue_rank,
       sum(revenue_cents) OVER leaders / nullif(sum(revenue_cents) OVER (), 0) AS cumulative_share
FROM (
    SELECT item_identifier,
           sum(item_outlet_sales::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT AS revenue_cents
    FROM outlet_sales
    WHERE item_identifier IS NOT NULL AND isfinite(item_outlet_sales) AND item_outlet_sales > 0
    GROUP BY item_identifier
)
WINDOW leaders AS (ORDER BY revenue_cents DESC, item_identifier)
"""


def _price_by(sales: DataFrame, *keys: str) -> DataFrame:
    total = F.sum("item_mrp").alias("total_mrp")
    mean = avg("item_mrp").alias("avg_mrp")
    return sales.groupBy(*keys).agg(total, mean)
