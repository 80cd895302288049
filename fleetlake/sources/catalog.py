"""Helpers for managing schemas, tables and views in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.workspace import get_workspace_root, generate_unique_name


def quote_identifier(name: str) -> str:
    """Quote each part of a dotted identifier for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the schema if it does not exist, storing its tables under ``location`` if given."""
    statement = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)}"
    if location:
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped}'"
    spark.sql(statement)


def create_unique_schema(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named schema in the workspace and return its name."""
    name = generate_unique_name(prefix)
    ensure_schema(spark, name, f"{get_workspace_root(spark)}/{name}")
    return name


def ensure_table(
    spark: SparkSession, name: str, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """Return the named table, creating it as an empty Parquet table if it does not exist.

    Uses DDL because ``saveAsTable`` writes files before registering the table. If interrupted, it
    leaves an orphaned directory that prevents later runs from creating a table with that name.
    """
    columns_ddl = schema.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({columns_ddl}) USING parquet {partition_clause}"
    )
    return spark.table(name)


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect())


def set_table_property(spark: SparkSession, name: str, key: str, value: int) -> None:
    """Set an integer table property under a dotted ``key``."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} SET TBLPROPERTIES ({quote_identifier(key)} = {value:d})"
    )


def replace_table(df: DataFrame, name: str) -> None:
    """Write ``df`` as a managed Parquet table, overwriting any existing table with that name."""
    if ensure_table(df.sparkSession, name, df.schema).dtypes == df.dtypes:
        df.write.insertInto(name, overwrite=True)
    else:
        df.write.saveAsTable(name, format="parquet", mode="overwrite")


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view defined by ``query``."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(name)} AS {query}")


def register_parquet(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register existing Parquet files as an external table."""
    spark.catalog.createTable(
        name, path, source="parquet", schema=StructType.fromDDL(schema)
    )
