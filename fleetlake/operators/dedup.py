"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest ``by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Partial
    aggregation means each task shuffles only one row per key, regardless of skew.
    """
    sort_columns = [*by, *(name for name in df.columns if name not in {*keys, *by})]
    if not sort_columns:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_kept"))
    return deduplicated.select(*keys, "_kept.*").select(*df.columns)


def only_value(name: str) -> Column:
    """Aggregate a column to its value if the group has one distinct non-null value, else null."""
    return when(F.min(name) == F.max(name), F.min(name)).alias(name)
