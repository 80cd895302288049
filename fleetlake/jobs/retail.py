"""Load retail CSV exports and publish them as tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_date,
    date_add,
    date_format,
    date_sub,
    datediff,
    lit,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.functions.numbers import to_number
from fleetlake.sources.catalog import replace_table
from fleetlake.sources.csv_files import read_exports, write_csv
from fleetlake.sources.tables import RETAIL_COLUMNS

HEADER_PREFIX = "Item_Identifier,"
ALL_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RETAIL_COLUMNS]
)


def prepare_exports(exports: DataFrame, run_date: date | None = None) -> DataFrame:
    """Cast weight and price to numbers, and add a flag and columns derived from the run date."""
    today = lit(run_date) if run_date else current_date()
    week_before = date_sub(today, 7)
    return exports.withColumns(
        {
            "item_weight": to_number(col("item_weight")),
            "item_mrp": to_number(col("item_mrp")),
            "flag": lit("new"),
            "curr_date": today,
            "week_after": date_add(today, 7),
            "week_before": date_format(week_before, "dd-MM-yyyy"),
            "days_between": datediff(today, week_before),
        }
    )


def publish_exports(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    table_name: str,
    view_name: str = "retail_sales",
    run_date: date | None = None,
) -> None:
    """Overwrite ``output_path/parquet``, ``output_path/csv``, a table and a view with the exports.

    The files are parsed once. The other outputs are copied from the Parquet output, so all share
    the same run date even when the job runs across midnight.
    """
    prepared = prepare_exports(
        read_exports(spark, exports_path, HEADER_PREFIX, ALL_STRING_SCHEMA), run_date
    )
    prepared.write.parquet(f"{output_path}/parquet", mode="overwrite")
    published = spark.read.schema(prepared.schema).parquet(f"{output_path}/parquet")
    write_csv(published, f"{output_path}/csv", mode="overwrite")
    replace_table(published, table_name)
    spark.table(table_name).createOrReplaceTempView(view_name)
