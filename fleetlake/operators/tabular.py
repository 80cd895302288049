"""Common DataFrame operations that take more than one Spark call to do safely."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    udf,
    when,
)
from pyspark.sql.types import DataType, StructType


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, null-filling missing columns; ``label_col`` names the source."""
    result, *remaining_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    for other_df in remaining_dfs:
        result = result.unionByName(other_df, allowMissingColumns=True)
    return result


def tag_rows(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in ``label_col``.

    Equivalent to a union of filters, but scans the table only once.
    """
    matches_any = lit(False)
    for condition in conditions.values():
        matches_any |= condition
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    tagged = df.filter(matches_any).select(explode(labels).alias(label_col), "*")
    return tagged.filter(col(label_col).isNotNull())


def with_inline_lookup(
    df: DataFrame, join_key: str, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Left-join literal ``rows``, matching their first field to ``join_key``.

    The rows are defined in code, so their size is known and they are safe to broadcast.
    """
    lookup_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = array(*(struct(*map(lit, row)).cast(lookup_schema) for row in rows))
    lookup = df.sparkSession.range(1, numPartitions=1).select(
        inline(literals.cast(f"array<struct<{lookup_schema.toDDL()}>>"))
    )
    lookup = lookup.withColumnRenamed(lookup_schema.names[0], join_key)
    return df.join(broadcast(lookup), join_key, "left").select(
        *df.columns, *lookup_schema.names[1:]
    )


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's non-null values into a sorted array, keeping duplicates.

    Duplicates are counted before the shuffle and expanded only in the output row, so a task
    collects a key's distinct values rather than all of its rows.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count("*").cast("int").alias("_copies")
    )
    entry = when(col(value_col).isNotNull(), struct(value_col, "_copies"))
    collected = value_counts.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias(output_col)
    )
    expanded = transform(
        output_col, lambda item: array_repeat(item[value_col], item["_copies"])
    )
    return collected.withColumn(output_col, flatten(expanded))


def cross_tabulate(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str | None, str],
    agg_expr: Column,
) -> DataFrame:
    """Pivot ``agg_expr`` on ``pivot_col``; ``aliases`` maps pivot values to output column names.

    Explicit pivot values avoid an extra pass to discover them and keep the schema stable.
    """
    return (
        df.groupBy(*keys)
        .pivot(pivot_col, list(aliases))
        .agg(agg_expr)
        .toDF(*keys, *aliases.values())
    )


def apply_arrow_udf(
    func: Callable, column: Column, return_type: DataType | str = "double"
) -> Column:
    """Apply ``func`` to each value as an Arrow-optimized UDF. Nulls bypass ``func``."""
    null_safe_udf = udf(
        lambda value: None if value is None else func(value), return_type, useArrow=True
    )
    return null_safe_udf(column)
