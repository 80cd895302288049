"""Predict an item's sales at an outlet.

Sales are modelled as list price times units sold. Units are estimated from the outlet's type, its
size and, given enough training rows, the individual outlet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from fleetlake.functions.numbers import finite_or_null, is_finite
from fleetlake.models.backoff import BackoffModel

FEATURES = ("outlet_type", "outlet_size", "outlet_identifier")


@dataclass(frozen=True)
class SalesModel:
    """A model of units sold per outlet, plus a fallback price for rows without a valid one."""

    units: BackoffModel
    usual_price: float


def fit(train_df: DataFrame) -> SalesModel:
    """Fit the model. Input rows must have a finite ``item_outlet_sales``."""
    fallback_price = train_df.agg(finite_or_null(avg(_valid_price()))).first()[0] or 1.0
    units = F.sum("item_outlet_sales") / F.sum(
        coalesce(_valid_price(), lit(fallback_price))
    )
    units_model = BackoffModel.fit(
        train_df, FEATURES, units, count("*"), prior_support=10
    )
    return SalesModel(units_model, fallback_price)


def score(model: SalesModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_sales``, which is finite even for null or unseen feature values."""
    sales = col("_units") * coalesce(_valid_price(), lit(model.usual_price))
    scored_df = model.units.predict(df, "_units", default=0.0)
    return scored_df.withColumn(
        "predicted_sales", zeroifnull(finite_or_null(sales))
    ).drop("_units")


def backtest(sales: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Score every ``hold_out_every``-th line with a model trained on the remaining lines."""
    labelled_df = sales.filter(is_finite(col("item_outlet_sales")))
    is_holdout = col("line_id") % hold_out_every == 0
    return score(
        fit(labelled_df.filter(~is_holdout)), labelled_df.filter(is_holdout)
    ).select(
        "line_id", col("item_outlet_sales").alias("actual_sales"), "predicted_sales"
    )


def _valid_price() -> Column:
    price = col("item_mrp")
    return when(is_finite(price) & (price > 0), price)
