"""Schemas and readers for the input tables, each stored as a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_SCHEMA = (
    "vehicle_id bigint, route string, destination string, latitude double, longitude double, "
    "is_delayed boolean, event_timestamp timestamp_ntz"
)
POSITION_COLUMNS = tuple(field.split()[0] for field in POSITION_SCHEMA.split(", "))
POSITION_KEY = ("vehicle_id", "event_timestamp")

# The twelve columns of a retail export, in file order.
RETAIL_SCHEMA = (
    "item_identifier string, item_weight string, item_fat_content string, item_visibility double, "
    "item_type string, item_mrp double, outlet_identifier string, outlet_establishment_year int, "
    "outlet_size string, outlet_location_type string, outlet_type string, item_outlet_sales double"
)
RETAIL_COLUMNS = tuple(field.split()[0] for field in RETAIL_SCHEMA.split(", "))

SCHEMAS = {
    "vehicle_positions": POSITION_SCHEMA,
    "lake_positions": POSITION_SCHEMA,
    "feed_polls": (
        "poll_id bigint, feed_id bigint, run_ts timestamp_ntz, http_status int, body string"
    ),
    "bucket_objects": "object_key string, modified_at timestamp_ntz, body string",
    "route_polls": "poll_id bigint, run_ts timestamp_ntz, http_status int, body string",
    "weather_polls": (
        "poll_id bigint, place string, run_ts timestamp_ntz, geocode_body string, "
        "archive_body string"
    ),
    "route_delays": "report_id bigint, reported_at timestamp_ntz, delays string",
    "outlet_sales": f"line_id bigint, {RETAIL_SCHEMA}",
    "retail_csv_lines": "line_id bigint, file_name string, line_text string",
    "driver_lines": "line_id bigint, line_text string",
    "employees": "emp_id string, emp_name string, dept_id string",
    "departments": "dept_id string, department string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
