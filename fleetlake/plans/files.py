"""Queries that read and write CSV and JSON files."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, regexp_extract

from fleetlake.jobs import retail
from fleetlake.sources import csv_files
from fleetlake.sources.catalog import create_unique_schema
from fleetlake.sources.json_lines import CORRUPT_LINE_COLUMN, read_json_lines
from fleetlake.sources.tables import RETAIL_COLUMNS, RETAIL_SCHEMA, read_table
from fleetlake.sources.text_lines import write_partitioned_files, write_lines
from fleetlake.workspace import materialize, generate_workspace_path

ROSTER_SCHEMA = (
    "driver_id bigint, name struct<given: string, family: string>, hired string, rating double, "
    f"permits array<string>, active boolean, remark string, {CORRUPT_LINE_COLUMN} string"
)

# Split each data line of the CSV exports into a list of fields.
EXPORT_FIELDS_CTE = r"""
split AS (
    SELECT [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields, file_name, line_id, starts_with(line_text, 'Item_Identifier,') AS is_header
    FROM retail_csv_lines WHERE regexp_matches(line_text, '\S')
), records AS (FROM split WHERE NOT is_header)"""
NAMED_FIELDS = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(RETAIL_COLUMNS, 1)
)


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the CSV exports, inferring each type from its values."""
    exports_path = _restore_text_files(
        spark, data_dir, "retail_csv_lines", order="line_id"
    )
    return csv_files.profile_exports(spark, exports_path, retail.HEADER_PREFIX)


EXPORT_PROFILE_SQL = f"""
WITH {EXPORT_FIELDS_CTE}, named AS (
    SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM (FROM split WHERE is_header ORDER BY line_id LIMIT 1)
), cells AS (
    SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM records
)
SELECT (place - 1)::INT AS column_index, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN count(try_cast(field AS DOUBLE)) = count(field) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS non_null_values
FROM named LEFT JOIN cells USING (place) GROUP BY place, column_name
"""


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema and flag columns that differ from their most common type."""
    # Hash the file name to get a directory name that is valid on any storage backend.
    lines = read_table(spark, data_dir, "retail_csv_lines").withColumn(
        "id", md5("file_name")
    )
    exports_path = generate_workspace_path(spark, "exports")
    write_partitioned_files(
        lines, exports_path, "line_text", order="line_id", folder="id"
    )
    profiles = materialize(csv_files.profile_files(spark, exports_path), "profiles")
    flagged = csv_files.with_type_drift(profiles)
    file_id = regexp_extract("file", r"/id=(\w+)/[^/]*$", 1)
    with_file_names = flagged.join(
        lines.select("id", "file_name").distinct(), file_id == col("id")
    )
    return with_file_names.select("file_name", *flagged.columns[1:])


FILE_PROFILES_SQL = f"""
WITH {EXPORT_FIELDS_CTE}, cells AS (
    SELECT file_name, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS place, opens
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS opens FROM split)
), profiles AS (
    SELECT file_name, place::INT AS column_index, header.field AS column_name,
           count(cell.field) AS non_null_values,
           CASE WHEN non_null_values = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(cell.field, ' *[+-]?[0-9]+ *')) THEN 'integer'
                WHEN count(try_cast(cell.field AS DOUBLE)) = non_null_values THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (FROM cells WHERE opens) AS header
    LEFT JOIN (FROM cells WHERE NOT opens) AS cell USING (file_name, place)
    GROUP BY file_name, place, header.field
)
SELECT * EXCLUDE (votes),
       first(inferred_type) OVER (PARTITION BY column_name ORDER BY votes DESC, inferred_type)
           AS usual_type,
       inferred_type <> usual_type AS drifted
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, inferred_type) AS votes FROM profiles)
"""


def scan_csv_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with the declared retail schema."""
    exports_path = _restore_text_files(spark, data_dir, "retail_csv_lines")
    return csv_files.read_exports(
        spark, exports_path, retail.HEADER_PREFIX, RETAIL_SCHEMA
    )


TYPED_EXPORTS_SQL = f"""
WITH {EXPORT_FIELDS_CTE}
SELECT * REPLACE (
    try_cast(item_visibility AS DOUBLE) AS item_visibility,
    try_cast(item_mrp AS DOUBLE) AS item_mrp,
    try_cast(regexp_extract(outlet_establishment_year, '^ *[+-]?[0-9]+ *$') AS INT)
        AS outlet_establishment_year,
    try_cast(item_outlet_sales AS DOUBLE) AS item_outlet_sales
)
FROM (SELECT {NAMED_FIELDS} FROM records)
"""


def retail_prepare_and_publish(
    spark: SparkSession, data_dir: str, run_date: date | None = date(2026, 8, 3)
) -> DataFrame:
    """Publish the CSV exports as of ``run_date``, and return the published table."""
    exports_path = _restore_text_files(spark, data_dir, "retail_csv_lines")
    table = f"{create_unique_schema(spark, 'retail')}.sales"
    retail.publish_exports(
        spark,
        exports_path,
        generate_workspace_path(spark, "retail"),
        table,
        run_date=run_date,
    )
    return spark.table(table)


PUBLISHED_SALES_SQL = f"""
WITH {EXPORT_FIELDS_CTE}
SELECT * REPLACE (
           try_cast(item_weight AS DOUBLE) AS item_weight, try_cast(item_mrp AS DOUBLE) AS item_mrp
       ),
       'new' AS flag, DATE '2026-08-03' AS curr_date, DATE '2026-08-10' AS week_after,
       '27-07-2026' AS week_before, 7 AS days_between
FROM (SELECT {NAMED_FIELDS} FROM records)
"""


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff roster from JSON Lines, keeping corrupt records as raw text."""
    roster_path = _restore_text_files(spark, data_dir, "driver_lines")
    return read_json_lines(spark, roster_path, ROSTER_SCHEMA).select(
        "driver_id",
        col("name.given").alias("given_name"),
        col("name.family").alias("family_name"),
        "hired",
        "rating",
        "permits",
        "active",
        "remark",
        CORRUPT_LINE_COLUMN,
    )


ROSTER_SQL = r"""
SELECT (doc ->> 'driver_id')::BIGINT AS driver_id, doc ->> '$.name.given' AS given_name,
       doc ->> '$.name.family' AS family_name, doc ->> 'hired' AS hired,
       (doc ->> 'rating')::DOUBLE AS rating, (doc -> 'permits')::VARCHAR[] AS permits,
       (doc ->> 'active')::BOOLEAN AS active, doc ->> 'remark' AS remark,
       if(doc IS NULL, line_text, NULL) AS corrupt_line
FROM (SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS doc FROM driver_lines)
WHERE regexp_matches(line_text, '\S')
"""


def sink_csv_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales to one CSV path with each save mode in turn, and return its final contents."""
    sales = read_table(spark, data_dir, "outlet_sales")
    path = generate_workspace_path(spark, "csv")
    csv_files.write_csv(sales, path, "overwrite")
    csv_files.write_csv(
        sales.filter(col("outlet_location_type") == "Tier 1"), path, "overwrite"
    )
    csv_files.write_csv(sales, path, "append")
    try:
        csv_files.write_csv(sales, path, "error")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"a write to the existing folder {path} was not refused")
    csv_files.write_csv(sales, path, "ignore")
    return csv_files.read_csv(spark, path, sales.schema)


SAVED_SALES_SQL = """
SELECT * REPLACE (
    nullif(item_identifier, '') AS item_identifier, nullif(item_weight, '') AS item_weight,
    nullif(item_fat_content, '') AS item_fat_content, nullif(item_type, '') AS item_type,
    nullif(outlet_identifier, '') AS outlet_identifier, nullif(outlet_size, '') AS outlet_size,
    nullif(outlet_location_type, '') AS outlet_location_type, nullif(outlet_type, '') AS outlet_type
)
FROM (FROM outlet_sales UNION ALL FROM outlet_sales WHERE outlet_location_type = 'Tier 1')
"""


def _restore_text_files(
    spark: SparkSession, data_dir: str, table: str, order: str | None = None
) -> str:
    """Write a table of lines as text files, and return the output directory."""
    path = generate_workspace_path(spark, table)
    write_lines(read_table(spark, data_dir, table), path, "line_text", order)
    return path
