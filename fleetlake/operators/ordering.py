"""Global sorting, ranking and running totals.

An unpartitioned window moves the whole table into one task. These operators instead partition rows
into ranges of roughly equal size, run a window over each range, and offset it by the totals of the
preceding ranges. Range bounds are fixed before the shuffle, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    collect_list,
    count,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from fleetlake.operators.joins import join_lookup
from fleetlake.session import get_shuffle_partitions
from fleetlake.workspace import materialize

RANGES_PER_PARTITION = 4
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 32

ASCENDING = True
DESCENDING = False


def sort_rows(
    df: DataFrame, directions: Mapping[str, bool], split_ties_by: Sequence[str] = ()
) -> DataFrame:
    """Sort by the given columns, each ``ASCENDING`` or ``DESCENDING``. Nulls sort lowest.

    Rows with equal sort keys go to the same task. Pass high-cardinality columns in
    ``split_ties_by`` to spread a skewed value across partitions.
    """
    order = {
        **directions,
        **{name: ASCENDING for name in split_ties_by if name not in directions},
    }
    return df.orderBy(*order, ascending=list(order.values()))


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each name and expression in ``totals``.

    ``order_by`` is ascending with nulls first; negate a numeric column to reverse it. It should end
    in a unique column, which makes the result deterministic and lets a skewed value span ranges.
    """
    sort_columns = [F.col(col) if isinstance(col, str) else col for col in order_by]
    sort_key = struct(
        *(col.alias(f"part{index}") for index, col in enumerate(sort_columns))
    )
    bucketed = _with_range_id(df.withColumn("_place", sort_key))

    # One row per range, so at most MAX_RANGES rows are sorted in one task and broadcast.
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_range",
            *(F.sum(name).over(preceding).alias(f"_before_{name}") for name in totals),
        )
    )

    range_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        _add_ignoring_nulls(
            F.col(f"_before_{name}"), F.sum(value).over(range_window)
        ).alias(name)
        for name, value in totals.items()
    ]
    return bucketed.join(broadcast(offsets), "_range", "left").select(
        *df.columns, *running_totals
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``."""
    return with_running_totals(df, order_by, {output_column: lit(1)})


def with_tie_inclusive_running_total(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``value_column``, including all rows tied on ``order_by``."""
    group_totals = materialize(
        df.groupBy(*order_by).agg(F.sum(value_column).alias("_sum")), "ties"
    )
    cumulative = with_running_totals(
        group_totals, order_by, {output_column: F.col("_sum")}
    )
    return join_lookup(df, cumulative.drop("_sum"), order_by, "left")


def with_ranks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``rank_asc``, ``rank_desc``, ``dense_rank_asc`` and ``dense_rank_desc``.

    Only the distinct values are ranked; their ranks are then joined back to the rows.
    """
    value_counts = materialize(
        df.groupBy(*order_by).agg(count("*").alias("_ties")), "ties"
    )
    row_count = value_counts.select(F.sum("_ties")).scalar()
    distinct_count = value_counts.select(count("*")).scalar()
    cumulative = with_running_totals(
        value_counts, order_by, {"_rows": F.col("_ties"), "_values": lit(1)}
    )
    ranks = cumulative.select(
        *order_by,
        (F.col("_rows") - F.col("_ties") + 1).alias("rank_asc"),
        (row_count - F.col("_rows") + 1).alias("rank_desc"),
        F.col("_values").alias("dense_rank_asc"),
        (distinct_count - F.col("_values") + 1).alias("dense_rank_desc"),
    )
    return join_lookup(df, ranks, order_by, "left")


def _with_range_id(df: DataFrame) -> DataFrame:
    """Add ``_range``, the number of bounds at or below sort key ``_place``, by binary search."""
    num_ranges = min(
        get_shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION, MAX_RANGES
    )
    bounds = _sample_range_bounds(df.select("_place"), num_ranges)
    range_id = F.col("_range")
    df = df.withColumn("_range", lit(0))
    for power in reversed(range((num_ranges - 1).bit_length())):
        step = 1 << power
        reaches_bound = F.col("_place") >= get(bounds, range_id + (step - 1))
        df = df.withColumn("_range", range_id + when(reaches_bound, step).otherwise(0))
    return df.drop("_place")


def _sample_range_bounds(sort_keys: DataFrame, num_ranges: int) -> Column:
    """Sample ``num_ranges - 1`` sorted range bounds and return them as a constant array.

    The bounds affect only partition balance, never results.
    """
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(sort_keys.count(), 1))
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("_place")).alias("sample")
    )
    quantiles = transform(
        sequence(lit(1), lit(num_ranges - 1)),
        lambda index: get("sample", (index / num_ranges * size("sample")).cast("int")),
    )
    bounds_json = sample.select(to_json(array_compact(quantiles))).first()[0]
    return sort_array(
        from_json(lit(bounds_json), ArrayType(sort_keys.schema["_place"].dataType))
    )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
