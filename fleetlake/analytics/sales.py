"""Data cleaning and reports for outlet item sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from fleetlake.functions.labels import first_match
from fleetlake.functions.numbers import finite_or_null, is_finite, to_number
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.ordering import with_running_totals
from fleetlake.workspace import materialize

# Imputation sources for missing weights, in priority order, mapped to their join keys.
WEIGHT_SOURCES = {"item": "item_identifier", "type": "item_type"}


def with_numeric_weight(sales: DataFrame) -> DataFrame:
    """Parse ``item_weight`` as a number. Non-numeric values become null."""
    return sales.withColumn("item_weight", to_number(col("item_weight")))


def with_filled_weight(sales: DataFrame) -> DataFrame:
    """Add ``filled_weight`` and its ``weight_source``.

    Missing or invalid weights are imputed with the item's mean, falling back to the item type's.
    Only those rows are joined; all others pass through without a shuffle.
    """
    parsed_weight = finite_or_null(to_number(col("item_weight")))
    rows_to_impute = sales.filter(parsed_weight.isNull())
    for source, key in WEIGHT_SOURCES.items():
        means = (
            sales.dropna(subset=key).groupBy(key).agg(avg(parsed_weight).alias(source))
        )
        rows_to_impute = join_lookup(rows_to_impute, means, [key], "left")
    source_cases = [(col(source).isNotNull(), source) for source in WEIGHT_SOURCES]
    imputed_rows = rows_to_impute.select(
        *sales.columns,
        coalesce(*WEIGHT_SOURCES).alias("filled_weight"),
        first_match(source_cases, default="none").alias("weight_source"),
    )
    original_rows = sales.withColumns(
        {"filled_weight": parsed_weight, "weight_source": lit("own")}
    )
    return original_rows.dropna(subset="filled_weight").unionByName(imputed_rows)


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank items by revenue and compute the cumulative share of total revenue at each rank.

    Refunds are excluded. Sales are summed as integer cents, so summation order has no effect.
    """
    amount = col("item_outlet_sales")
    revenue = col("revenue_cents")
    cents = (amount.cast("decimal(19,2)") * 100).cast("long")
    item_revenue = materialize(
        sales.filter(
            col("item_identifier").isNotNull() & is_finite(amount) & (amount > 0)
        )
        .groupBy("item_identifier")
        .agg(F.sum(cents).alias("revenue_cents")),
        "item_revenue",
    )
    ranked = with_running_totals(
        item_revenue,
        [-revenue, "item_identifier"],
        {"revenue_rank": lit(1), "earned": revenue},
    )
    cumulative_share = try_divide(
        "earned", item_revenue.select(F.sum(revenue)).scalar()
    )
    return ranked.withColumn("cumulative_share", cumulative_share).drop("earned")
