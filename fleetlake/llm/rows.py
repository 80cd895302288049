"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from fleetlake.operators.ordering import with_row_number
from fleetlake.workspace import materialize


def pack_rows(rows: DataFrame, **helper_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so its columns cannot collide with ``helper_columns``."""
    aliased_columns = (column.alias(name) for name, column in helper_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_columns``, replacing fields of the same name."""
    names = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    )
    return packed_df.select(
        *(col("row")[name].alias(name) for name in names), *extra_columns
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns into a sort key that keeps row order deterministic across task retries."""
    columns = (col("`" + name.replace("`", "``") + "`") for name in rows.columns)
    # Cast to string so any type is hashable. xxhash64 skips nulls, so include a null flag.
    return xxhash64(
        *(struct(column.isNull(), column.cast("string")) for column in columns)
    )


def materialize_with_salt(rows: DataFrame, purpose: str) -> DataFrame:
    """Add a unique ``salt`` to each row, materialized so it is stable across task retries."""
    return materialize(rows.withColumn("salt", monotonically_increasing_id()), purpose)


def number_duplicates(packed_df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based ``number`` ordered by ``order_by``. Salting spreads duplicates across tasks."""
    return with_row_number(
        materialize_with_salt(packed_df, "repeats"), [*order_by, "salt"], "number"
    ).drop("salt")


def document_key(*extra_columns: str) -> Column:
    """Build a key that sorts by ``doc_id`` and distinguishes documents with null or duplicate ids.

    The key is a struct, so joins on it are null-safe. All fields are nullable to match the
    materialized schema; otherwise a join would need a cast, which costs an extra shuffle.
    """
    null_id_flag = when(col("doc_id").isNull(), True).alias("unnamed")
    text_hash = when(col("text").isNotNull(), xxhash64("text")).alias("hash")
    return struct(null_id_flag, "doc_id", text_hash, *extra_columns)
