"""Hierarchical backoff model that shrinks each group's estimate towards its parent's.

With features ``(a, b)`` there is one global estimate, one per ``a`` and one per ``(a, b)``. A group
with low support stays near its parent's value, and an unseen group falls back to it. Fitting is a
single rollup, and the model is stored as a table, so it scales to any number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, grouping_id, lit, zeroifnull

from fleetlake.functions.numbers import is_finite
from fleetlake.operators.joins import join_lookup
from fleetlake.workspace import materialize


@dataclass(frozen=True, eq=False)
class BackoffModel:
    """Per-group estimates with hierarchical shrinkage.

    ``prior_support`` is the support at which a group and its parent are weighted equally.
    """

    features: tuple[str, ...]
    groups: DataFrame
    prior_support: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        estimate: Column,
        support: Column,
        prior_support: float,
    ) -> BackoffModel:
        """Compute the ``estimate`` and ``support`` aggregates for every prefix of ``features``."""
        groups_df = train_df.rollup(*features).agg(
            (len(features) - bit_count(grouping_id())).alias("_depth"),
            estimate.cast("double").alias("_estimate"),
            support.alias("_support"),
        )
        valid_df = groups_df.filter(is_finite(col("_estimate")))
        return cls(tuple(features), materialize(valid_df, "model"), prior_support)

    def predict(self, df: DataFrame, output_column: str, default: float) -> DataFrame:
        """Add predictions as ``output_column``; ``default`` replaces a missing global estimate."""
        global_estimate = self._level(0).select(F.max("_estimate")).scalar()
        df = df.withColumn(output_column, coalesce(global_estimate, lit(default)))
        weight = zeroifnull(col("_support") / (col("_support") + self.prior_support))
        smoothed_estimate = weight * zeroifnull("_estimate") + (1 - weight) * col(
            output_column
        )
        for depth in range(1, len(self.features) + 1):
            joined_df = join_lookup(
                df, self._level(depth), self.features[:depth], "left"
            )
            df = joined_df.withColumn(output_column, smoothed_estimate).drop(
                "_estimate", "_support"
            )
        return df

    def _level(self, depth: int) -> DataFrame:
        level_df = self.groups.filter(col("_depth") == depth)
        return level_df.select(*self.features[:depth], "_estimate", "_support")
