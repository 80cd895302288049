"""Queries for global sorts, rankings and running totals over the sales table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.analytics.sales import with_numeric_weight
from fleetlake.operators import ordering
from fleetlake.operators.ordering import ASCENDING, DESCENDING
from fleetlake.plans.sales_rows import TYPED_WEIGHT_CTE
from fleetlake.sources.tables import read_table

WEIGHT_COLUMNS = ("line_id", "item_identifier", "item_weight", "item_visibility")
WEIGHT_DESC_VISIBILITY_ASC = {"item_weight": DESCENDING, "item_visibility": ASCENDING}


def sort_single(
    spark: SparkSession,
    data_dir: str,
    column: str = "item_visibility",
    direction: bool = ASCENDING,
) -> DataFrame:
    """Sort all sales rows by one column (by default, ascending item visibility)."""
    sales = read_table(spark, data_dir, "outlet_sales")
    ordered = ordering.sort_rows(sales, {column: direction}, split_ties_by=["line_id"])
    return ordered.select(
        "line_id", "item_identifier", "outlet_identifier", "item_visibility"
    )


LINES_BY_VISIBILITY_SQL = """
SELECT line_id, item_identifier, outlet_identifier, item_visibility
FROM outlet_sales ORDER BY item_visibility NULLS FIRST
"""


def sort_multi(
    spark: SparkSession,
    data_dir: str,
    directions: Mapping[str, bool] = WEIGHT_DESC_VISIBILITY_ASC,
) -> DataFrame:
    """Sort all sales rows by multiple columns, each with its own sort direction."""
    sales = with_numeric_weight(read_table(spark, data_dir, "outlet_sales"))
    return ordering.sort_rows(sales, directions, split_ties_by=["line_id"]).select(
        *WEIGHT_COLUMNS
    )


LINES_BY_WEIGHT_SQL = f"""
WITH {TYPED_WEIGHT_CTE}
SELECT line_id, item_identifier, item_weight, item_visibility
FROM weighed ORDER BY item_weight DESC, item_visibility NULLS FIRST
"""


def top_heaviest_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the top N rows by weight. Each task keeps only its top N, avoiding a global sort."""
    directions = {
        "item_weight": DESCENDING,
        "item_visibility": DESCENDING,
        "line_id": ASCENDING,
    }
    return sort_multi(spark, data_dir, directions).limit(rows)


HEAVIEST_LINES_SQL = f"""
WITH {TYPED_WEIGHT_CTE}
SELECT line_id, item_identifier, item_weight, item_visibility
FROM weighed ORDER BY item_weight DESC, item_visibility DESC, line_id LIMIT 10
"""


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers ordered by item, then line ID."""
    sales = read_table(spark, data_dir, "outlet_sales").select(
        "line_id", "item_identifier"
    )
    return ordering.with_row_number(sales, ["item_identifier", "line_id"], "row_num")


LINE_NUMBERS_SQL = """
SELECT line_id, item_identifier,
       row_number() OVER (ORDER BY item_identifier NULLS FIRST, line_id) AS row_num
FROM outlet_sales
"""


def window_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global ranks and dense ranks ordered by item."""
    sales = read_table(spark, data_dir, "outlet_sales").select(
        "line_id", "item_identifier"
    )
    return ordering.with_ranks(sales, ["item_identifier"]).drop("rank_desc")


ITEM_RANKS_SQL = """
SELECT line_id, item_identifier,
       rank() OVER (ORDER BY item_identifier NULLS FIRST) AS rank_asc,
       dense_rank() OVER (ORDER BY item_identifier NULLS FIRST) AS dense_rank_asc,
       dense_rank() OVER (ORDER BY item_identifier DESC NULLS LAST) AS dense_rank_desc
FROM outlet_sales
"""


def window_cumsum_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of list price ordered by item type; tied rows share one total."""
    sales = read_table(spark, data_dir, "outlet_sales")
    totals = ordering.with_tie_inclusive_running_total(
        sales, ["item_type"], "item_mrp", "cumsum"
    )
    return totals.select("line_id", "item_type", "cumsum")


RUNNING_PRICE_BY_TYPE_SQL = """
SELECT line_id, item_type, sum(item_mrp) OVER (ORDER BY item_type NULLS FIRST) AS cumsum
FROM outlet_sales
"""


def window_cumsum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-by-row running total of list price ordered by item type, then line ID."""
    sales = read_table(spark, data_dir, "outlet_sales")
    order_by = ["item_type", "line_id"]
    totals = ordering.with_running_totals(sales, order_by, {"cumsum": col("item_mrp")})
    return totals.select("line_id", "item_type", "cumsum")


RUNNING_PRICE_BY_LINE_SQL = """
SELECT line_id, item_type, sum(item_mrp) OVER (ORDER BY item_type NULLS FIRST, line_id) AS cumsum
FROM outlet_sales
"""
