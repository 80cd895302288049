"""Read, write and profile CSV files."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_if,
    from_csv,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetlake.functions.labels import first_match, is_blank
from fleetlake.functions.numbers import NUMBER_PATTERN, INTEGER_PATTERN, to_number
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.parquet import empty_table

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches a comma followed by a quoted or unquoted field.
FIELD_PATTERN = r',((?:"[^"]*+")++|[^,]*+)'
PROFILE_SCHEMA = (
    "column_index int, column_name string, inferred_type string, non_null_values bigint"
)
SPARK_TYPES = {"integer": "long", "double": "double", "string": "string"}


def read_exports(
    spark: SparkSession,
    path: str,
    header_prefix: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files with a header and one record per line.

    Any line starting with ``header_prefix`` is treated as a header, so exports may be concatenated
    or split. The prefix defaults to the first line of the first file. Fields map to ``schema`` by
    position; if omitted, the schema is inferred from all rows. Empty, missing and uncastable
    fields become null; extra fields are dropped.
    """
    if header_prefix is None:
        header_prefix = _find_first_line(spark.read.text(path), "")
    if schema is None:
        schema = StructType()
        for profile in sorted(profile_exports(spark, path, header_prefix).collect()):
            schema.add(profile.column_name, SPARK_TYPES[profile.inferred_type])
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = _split(spark.read.text(path), header_prefix, len(fields))
    return raw_df.select(
        *(_cast_field(raw_df[index], field) for index, field in enumerate(fields))
    )


def profile_exports(spark: SparkSession, path: str, header_prefix: str) -> DataFrame:
    """Return the name, inferred type and non-null count of each column in the first header.

    The type is ``integer`` if all values are integers, ``double`` if all are numeric, and
    otherwise ``string``. Types and counts are computed in a single pass over all rows.
    """
    lines_df = spark.read.text(path)
    names = next(csv.reader([_find_first_line(lines_df, header_prefix)]))
    if not names:
        return empty_table(spark, PROFILE_SCHEMA)
    raw_df = _split(lines_df, header_prefix, len(names))
    profiles = (
        _profile_column(index, name, raw_df[index]) for index, name in enumerate(names)
    )
    return raw_df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Profile each file under ``path`` like ``profile_exports``, with its first line as the header.

    Headers are not known in advance, and large files are split across tasks. A single pass
    therefore counts values on all lines, and the header's contribution is subtracted afterwards.
    """
    line, text = col("value"), col("text")
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(~is_blank(line))
    fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN))
    cells_df = (
        lines_df.select(
            col("_metadata.file_path").alias("file"), _place().alias("place"), line
        )
        .select("file", "place", posexplode(fields).alias("column_index", "text"))
        .withColumn("text", _unquote(text))
    )
    patterns = {"values": "", "whole": INTEGER_PATTERN, "numbers": NUMBER_PATTERN}
    counts = (
        count_if(text.rlike(pattern)).alias(metric)
        for metric, pattern in patterns.items()
    )
    first_cell = F.min(struct("place", text)).alias("first")
    column_name = col("first.text")
    non_null_count, integer_count, numeric_count = (
        col(metric) - zeroifnull(column_name.rlike(pattern).cast("int"))
        for metric, pattern in patterns.items()
    )
    type_rules = [
        (non_null_count == 0, "string"),
        (integer_count == non_null_count, "integer"),
        (numeric_count == non_null_count, "double"),
    ]
    return (
        cells_df.groupBy("file", "column_index")
        .agg(first_cell, *counts)
        .withColumn(
            "header_place", F.min("first.place").over(Window.partitionBy("file"))
        )
        .filter(col("first.place") == col("header_place"))
        .select(
            "file",
            "column_index",
            column_name.alias("column_name"),
            non_null_count.alias("non_null_values"),
            first_match(type_rules, default="string").alias("inferred_type"),
        )
    )


def with_type_drift(profiles_df: DataFrame) -> DataFrame:
    """Add the most common type per column name as ``usual_type`` and flag others as ``drifted``.

    Ties between equally common types are broken alphabetically.
    """
    most_common_type = min_by("inferred_type", struct(-col("count"), "inferred_type"))
    type_counts_df = profiles_df.groupBy("column_name", "inferred_type").count()
    usual_types_df = type_counts_df.groupBy("column_name").agg(
        most_common_type.alias("usual_type")
    )
    joined_df = join_lookup(profiles_df, usual_types_df, ["column_name"], "inner")
    return joined_df.withColumn("drifted", col("inferred_type") != col("usual_type"))


def write_csv(
    df: DataFrame, path: str, mode: str = "error", header: bool = False
) -> None:
    """Write a CSV directory with save mode ``overwrite``, ``append``, ``error`` or ``ignore``."""
    df.write.options(**DIALECT, emptyValue="").csv(path, mode=mode, header=header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read ``write_csv`` output, including multiline fields. Empty strings become null."""
    reader = spark.read.schema(schema).options(**DIALECT)
    return reader.csv(path, header=header, multiLine=True, lineSep="\n")


def _find_first_line(lines_df: DataFrame, prefix: str) -> str:
    """Return the first non-blank line with ``prefix`` by file path and position, or ``""``."""
    line = col("value")
    candidates_df = lines_df.filter(~is_blank(line) & line.startswith(prefix))
    indexed_df = candidates_df.withColumn(
        "place", struct("_metadata.file_path", _place())
    )
    return indexed_df.agg(min_by(line, "place")).first()[0] or ""


def _place() -> Column:
    """Return a sort key that preserves line order within a file."""
    return struct("_metadata.file_block_start", monotonically_increasing_id())


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _split(lines_df: DataFrame, header_prefix: str, num_columns: int) -> DataFrame:
    """Parse lines into ``num_columns`` string columns, skipping headers and blank lines."""
    line = col("value")
    raw_schema = StructType()
    for index in range(num_columns):
        raw_schema.add(f"field{index}", "string")
    data_df = lines_df.filter(~is_blank(line) & ~line.startswith(header_prefix))
    return data_df.select(
        inline(array(from_csv(line, raw_schema.simpleString(), DIALECT)))
    )


def _cast_field(text: Column, field: StructField) -> Column:
    typed = (
        to_number(text)
        if field.dataType == DoubleType()
        else text.try_cast(field.dataType)
    )
    return typed.alias(field.name)


def _profile_column(index: int, name: str, text: Column) -> Column:
    type_rules = [
        (bool_and(text.rlike(INTEGER_PATTERN)), "integer"),
        (bool_and(text.rlike(NUMBER_PATTERN)), "double"),
    ]
    return struct(
        lit(index).alias("column_index"),
        lit(name).alias("column_name"),
        first_match(type_rules, default="string").alias("inferred_type"),
        count(text).alias("non_null_values"),
    )
