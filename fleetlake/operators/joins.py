"""Equi-joins that stay parallel when join keys are skewed.

Adaptive query execution (AQE) splits skewed join partitions and broadcasts a side that turns out
to be small at runtime. However, it can only split a side that is never null-padded, and only if
both sides come directly from a shuffle. These joins are structured to meet both conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The join is null-safe. Packing the keys into one struct also forces a separate shuffle of a
    lookup that was just aggregated by those keys, which AQE needs to split skewed partitions.
    """
    join_key = struct(*keys)
    value_columns = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.select(join_key.alias("_key"), *value_columns)
    return df.join(keyed_lookup, join_key == col("_key"), how).drop("_key")


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose key is in ``right``, using null-safe equality."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose key is not in ``right``, using null-safe equality."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_anti")


def anti_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return the ``left`` rows whose key is not in ``right``. Null keys never match."""
    non_null_keys = right.select(col(right_key).alias(left_key)).filter(
        col(left_key).isNotNull()
    )
    return anti_join_null_safe(left, non_null_keys, [left_key])


def skew_safe_right_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Perform a right outer join that tolerates skew in ``left``. Column names must not overlap.

    AQE can split the left side of an inner join but not of a right join, so this unions the inner
    join with the unmatched right rows.
    """
    matched = left.join(right, col(left_key) == col(right_key))
    unmatched = anti_join(right, right_key, left, left_key)
    return matched.unionByName(unmatched, allowMissingColumns=True)
