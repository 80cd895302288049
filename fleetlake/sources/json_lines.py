"""Read line-delimited JSON files and conform them to a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from fleetlake.functions.json_text import STRICT_JSON, parse_object
from fleetlake.functions.labels import is_blank
from fleetlake.session import session_settings

CORRUPT_LINE_COLUMN = "corrupt_line"
# JSON keys are case-sensitive. By default, Spark rejects a file with both ``name`` and ``Name``.
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


def read_json_lines(
    spark: SparkSession, path: str, target_schema: StructType | str | None = None
) -> DataFrame:
    """Read one row per non-blank line, inferring the schema from all lines.

    A line that is not a single valid JSON object is preserved in ``corrupt_line``, with nulls in
    the other columns. If given, ``target_schema`` is applied with ``conform_to_schema``. Fields
    inferred as double are then cast from their raw text, so a single fractional value does not
    cause integers in the same column to lose precision.
    """
    reader = spark.read.options(
        **STRICT_JSON, columnNameOfCorruptRecord=CORRUPT_LINE_COLUMN
    )
    line = col("value")
    with session_settings(spark, CASE_SENSITIVE_CONF):
        inferred_schema = StructType(
            [f for f in reader.json(path).schema if f.name != CORRUPT_LINE_COLUMN]
        )
        record = parse_object(
            line,
            (
                inferred_schema
                if target_schema is None
                else _replace_doubles_with_strings(inferred_schema)
            ),
        )
        parsed_df = (
            spark.read.text(path)
            .filter(~is_blank(line))
            .select(line, record.alias("record"))
            .select(
                "record.*",
                when(col("record").isNull(), line).alias(CORRUPT_LINE_COLUMN),
            )
        )
    return (
        parsed_df
        if target_schema is None
        else conform_to_schema(parsed_df, target_schema)
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Convert a DataFrame from its inferred schema to ``schema``.

    Schema inference omits fields that never appear and falls back to strings for mixed-type
    fields. Missing fields become null, and mixed-type fields are parsed value by value so that
    one malformed record does not invalidate the whole column.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with session_settings(df.sparkSession, CASE_SENSITIVE_CONF):
        return df.select(
            _conform_value(struct("*"), df.schema, target_schema).alias("row")
        ).select("row.*")


def _replace_doubles_with_strings(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f.name, _replace_doubles_with_strings(f.dataType))
                for f in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_replace_doubles_with_strings(dtype.elementType))
    return StringType() if dtype == DoubleType() else dtype


def _conform_value(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    nested_types = (StructType, ArrayType)
    if isinstance(target_type, nested_types) and isinstance(source_type, StringType):
        return from_json(value, target_type)
    if isinstance(target_type, StructType) and isinstance(source_type, StructType):
        field_types = {field.name: field.dataType for field in source_type}
        fields = (
            _conform_value(
                value[field.name], field_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType) and isinstance(source_type, ArrayType):
        return transform(
            value,
            lambda item: _conform_value(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if (
        source_type is None
        or isinstance(target_type, nested_types)
        or isinstance(source_type, nested_types)
    ):
        return lit(None).cast(target_type)
    return value.try_cast(target_type)
