"""Parse vehicle snapshots: JSON documents listing the positions of a feed's vehicles.

The transformations take a batch or streaming DataFrame with the raw JSON in ``body``. All other
columns are treated as source metadata and passed through to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    posexplode_outer,
    when,
    zeroifnull,
)

from fleetlake.feeds.envelope import ENVELOPE, parse_response
from fleetlake.functions.numbers import to_number
from fleetlake.functions.times import calendar_parts, parse_compact_minute
from fleetlake.sources.tables import POSITION_COLUMNS

# The declared fields of a vehicle entry. All are read as strings and cast per entry, so a JSON
# type mismatch affects only that value.
ENTRY_FIELDS = ("vid", "rt", "des", "lat", "lon", "dly", "tmstmp")

MALFORMED_BODY = "malformed_body"
BAD_VEHICLE_ID = "bad_vehicle_id"
BAD_TIMESTAMP = "bad_timestamp"


def parse_snapshot(body: Column) -> Column:
    """Parse a snapshot; return null if it is malformed or does not match the declared schema."""
    entry_ddl = ", ".join(f"{name}: string" for name in ENTRY_FIELDS)
    return parse_response(body, f"vehicle: array<struct<{entry_ddl}>>")


def vehicle_list(snapshot: Column) -> Column:
    """Return the vehicle array of a parsed snapshot, or null if it is missing."""
    return snapshot[ENVELOPE]["vehicle"]


def vehicle_count(snapshot: Column) -> Column:
    """Return the number of entries in a parsed snapshot, or 0 if it has no vehicle array."""
    return zeroifnull(array_size(vehicle_list(snapshot)))


def parse_vehicle_records(documents: DataFrame) -> DataFrame:
    """Return one row per entry and one per malformed document, with one parse and no shuffle.

    Each record has the position columns, its ``entry_index``, the raw ``vid`` and ``tmstmp``, and a
    rejection ``reason`` if it is invalid.
    """
    metadata_columns = [name for name in documents.columns if name != "body"]
    snapshot = col("snapshot")
    entry = col("entry")
    entries = (
        documents.select(
            *metadata_columns, parse_snapshot(col("body")).alias("snapshot")
        )
        .select(
            *metadata_columns,
            snapshot.isNull().alias("malformed"),
            vehicle_list(snapshot).alias("all"),
        )
        .select(
            *metadata_columns,
            "malformed",
            posexplode_outer("all").alias("entry_index", "entry"),
        )
        .filter(col("malformed") | col("entry_index").isNotNull())
    )
    typed_records = entries.select(
        *metadata_columns,
        "entry_index",
        "entry.vid",
        "entry.tmstmp",
        entry["vid"].try_cast("long").alias("vehicle_id"),
        entry["rt"].alias("route"),
        entry["des"].alias("destination"),
        to_number(entry["lat"]).alias("latitude"),
        to_number(entry["lon"]).alias("longitude"),
        entry["dly"].try_cast("boolean").alias("is_delayed"),
        parse_compact_minute(entry["tmstmp"]).alias("event_timestamp"),
    )
    return typed_records.withColumn(
        "reason",
        when(col("entry_index").isNull(), MALFORMED_BODY)
        .when(col("vehicle_id").isNull(), BAD_VEHICLE_ID)
        .when(col("event_timestamp").isNull(), BAD_TIMESTAMP),
    )


def select_valid_positions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return positions with a valid vehicle ID and timestamp, including any ``extra_columns``."""
    return records.filter(col("reason").isNull()).select(
        *POSITION_COLUMNS, *extra_columns
    )


def select_rejected_records(records: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return invalid records with their ``metadata_columns`` and rejection reason."""
    rejected = records.filter(col("reason").isNotNull())
    return rejected.select(*metadata_columns, "entry_index", "reason", "vid", "tmstmp")


def flatten_positions(documents: DataFrame) -> DataFrame:
    """Return one typed row per entry, valid or not, with the calendar parts of its event time."""
    metadata_columns = [name for name in documents.columns if name != "body"]
    entries = parse_vehicle_records(documents).filter(col("entry_index").isNotNull())
    positions = entries.select(*metadata_columns, *POSITION_COLUMNS)
    return positions.withColumns(calendar_parts(col("event_timestamp")))


def count_entries_per_route(documents: DataFrame) -> DataFrame:
    """Count vehicle ``entries`` per ``route`` across all documents."""
    positions = flatten_positions(documents.select("body"))
    return positions.groupBy("route").agg(count("*").alias("entries"))
